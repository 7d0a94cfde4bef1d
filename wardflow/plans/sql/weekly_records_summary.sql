-- Rows loaded per week, oldest first.
SELECT collection_week, count(*) AS records_loaded
FROM weekly_logs
GROUP BY collection_week
ORDER BY collection_week

-- The newest loaded week.
SELECT max(collection_week) AS week FROM weekly_logs

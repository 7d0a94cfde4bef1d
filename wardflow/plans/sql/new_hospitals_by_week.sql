-- Hospitals reporting for the first time, per week.
SELECT collection_week, count(*) AS n_new
FROM (SELECT hospital_pk, min(collection_week) AS collection_week FROM weekly_logs GROUP BY hospital_pk)
GROUP BY collection_week

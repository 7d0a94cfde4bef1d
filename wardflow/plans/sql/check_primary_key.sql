-- Rows whose primary key value occurs more than once.
SELECT 'locations' AS table_name, 'primary key' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows
FROM (SELECT count(*) AS n FROM locations WHERE zipcode IS NOT NULL GROUP BY zipcode HAVING count(*) > 1)
UNION ALL
SELECT 'hospital' AS table_name, 'primary key' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows
FROM (SELECT count(*) AS n FROM hospital WHERE hospital_pk IS NOT NULL GROUP BY hospital_pk HAVING count(*) > 1)
UNION ALL
SELECT 'weekly_logs' AS table_name, 'primary key' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows
FROM (SELECT count(*) AS n FROM weekly_logs WHERE hospital_pk IS NOT NULL AND collection_week IS NOT NULL GROUP BY hospital_pk, collection_week HAVING count(*) > 1)
UNION ALL
SELECT 'hospital_quality' AS table_name, 'primary key' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows
FROM (SELECT count(*) AS n FROM hospital_quality WHERE hospital_pk IS NOT NULL AND date_updated IS NOT NULL GROUP BY hospital_pk, date_updated HAVING count(*) > 1)

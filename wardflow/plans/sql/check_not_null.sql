-- Nulls in every required column of the stored tables.
SELECT 'locations' AS table_name, 'zipcode not null' AS check_name, CAST(count(*) FILTER (WHERE zipcode IS NULL) AS BIGINT) AS n_rows FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'state not null' AS check_name, CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) AS n_rows FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'city not null' AS check_name, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS n_rows FROM locations
UNION ALL
SELECT 'hospital' AS table_name, 'hospital_pk not null' AS check_name, CAST(count(*) FILTER (WHERE hospital_pk IS NULL) AS BIGINT) AS n_rows FROM hospital
UNION ALL
SELECT 'hospital' AS table_name, 'hospital_name not null' AS check_name, CAST(count(*) FILTER (WHERE hospital_name IS NULL) AS BIGINT) AS n_rows FROM hospital
UNION ALL
SELECT 'hospital' AS table_name, 'zipcode not null' AS check_name, CAST(count(*) FILTER (WHERE zipcode IS NULL) AS BIGINT) AS n_rows FROM hospital
UNION ALL
SELECT 'weekly_logs' AS table_name, 'collection_week not null' AS check_name, CAST(count(*) FILTER (WHERE collection_week IS NULL) AS BIGINT) AS n_rows FROM weekly_logs
UNION ALL
SELECT 'weekly_logs' AS table_name, 'hospital_pk not null' AS check_name, CAST(count(*) FILTER (WHERE hospital_pk IS NULL) AS BIGINT) AS n_rows FROM weekly_logs
UNION ALL
SELECT 'hospital_quality' AS table_name, 'quality_rating not null' AS check_name, CAST(count(*) FILTER (WHERE quality_rating IS NULL) AS BIGINT) AS n_rows FROM hospital_quality
UNION ALL
SELECT 'hospital_quality' AS table_name, 'date_updated not null' AS check_name, CAST(count(*) FILTER (WHERE date_updated IS NULL) AS BIGINT) AS n_rows FROM hospital_quality
UNION ALL
SELECT 'hospital_quality' AS table_name, 'hospital_pk not null' AS check_name, CAST(count(*) FILTER (WHERE hospital_pk IS NULL) AS BIGINT) AS n_rows FROM hospital_quality

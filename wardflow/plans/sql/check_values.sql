-- Rows breaking a value check of the schema.
SELECT 'weekly_logs' AS table_name, 'adult_beds_available_avg >= 0' AS check_name, CAST(count(*) FILTER (WHERE adult_beds_available_avg < 0) AS BIGINT) AS n_rows FROM weekly_logs
UNION ALL
SELECT 'weekly_logs' AS table_name, 'pediatric_beds_available_avg >= 0' AS check_name, CAST(count(*) FILTER (WHERE pediatric_beds_available_avg < 0) AS BIGINT) AS n_rows FROM weekly_logs
UNION ALL
SELECT 'weekly_logs' AS table_name, 'adult_beds_occupied_avg >= 0' AS check_name, CAST(count(*) FILTER (WHERE adult_beds_occupied_avg < 0) AS BIGINT) AS n_rows FROM weekly_logs
UNION ALL
SELECT 'weekly_logs' AS table_name, 'pediatric_beds_occupied_avg >= 0' AS check_name, CAST(count(*) FILTER (WHERE pediatric_beds_occupied_avg < 0) AS BIGINT) AS n_rows FROM weekly_logs
UNION ALL
SELECT 'weekly_logs' AS table_name, 'icu_beds_available_avg >= 0' AS check_name, CAST(count(*) FILTER (WHERE icu_beds_available_avg < 0) AS BIGINT) AS n_rows FROM weekly_logs
UNION ALL
SELECT 'weekly_logs' AS table_name, 'icu_beds_occupied_avg >= 0' AS check_name, CAST(count(*) FILTER (WHERE icu_beds_occupied_avg < 0) AS BIGINT) AS n_rows FROM weekly_logs
UNION ALL
SELECT 'weekly_logs' AS table_name, 'confirmed_covid_hospitalized_avg >= 0' AS check_name, CAST(count(*) FILTER (WHERE confirmed_covid_hospitalized_avg < 0) AS BIGINT) AS n_rows FROM weekly_logs
UNION ALL
SELECT 'weekly_logs' AS table_name, 'confirmed_covid_icu_avg >= 0' AS check_name, CAST(count(*) FILTER (WHERE confirmed_covid_icu_avg < 0) AS BIGINT) AS n_rows FROM weekly_logs
UNION ALL
SELECT 'weekly_logs', 'adult_beds_occupied_avg <= adult_beds_available_avg', CAST(count(*) FILTER (WHERE adult_beds_occupied_avg > adult_beds_available_avg) AS BIGINT) FROM weekly_logs
UNION ALL
SELECT 'weekly_logs', 'pediatric_beds_occupied_avg <= pediatric_beds_available_avg', CAST(count(*) FILTER (WHERE pediatric_beds_occupied_avg > pediatric_beds_available_avg) AS BIGINT) FROM weekly_logs
UNION ALL
SELECT 'weekly_logs', 'icu_beds_occupied_avg <= icu_beds_available_avg', CAST(count(*) FILTER (WHERE icu_beds_occupied_avg > icu_beds_available_avg) AS BIGINT) FROM weekly_logs
UNION ALL
SELECT 'weekly_logs', 'confirmed_covid_icu_avg <= confirmed_covid_hospitalized_avg', CAST(count(*) FILTER (WHERE confirmed_covid_icu_avg > confirmed_covid_hospitalized_avg) AS BIGINT) FROM weekly_logs
UNION ALL
SELECT 'locations', 'zipcode length <= 5', CAST(count(*) FILTER (WHERE length(zipcode) > 5) AS BIGINT) FROM locations
UNION ALL
SELECT 'hospital', 'zipcode length <= 5', CAST(count(*) FILTER (WHERE length(zipcode) > 5) AS BIGINT) FROM hospital
UNION ALL
SELECT 'hospital', 'fips_code length <= 5', CAST(count(*) FILTER (WHERE length(fips_code) > 5) AS BIGINT) FROM hospital
UNION ALL
SELECT 'hospital_quality', 'quality_rating in domain', CAST(count(*) FILTER (WHERE quality_rating NOT IN ('1', '2', '3', '4', '5', 'Not Available')) AS BIGINT) FROM hospital_quality

-- Rows appended by loading the earliest-arriving weekly file that the gate accepts.
WITH clean AS (
    SELECT source_file, source_row, hospital_pk, state, hospital_name, address, city,
       CASE WHEN zip = '' THEN NULL WHEN length(zip) < 5 THEN lpad(zip, 5, '0') ELSE zip END AS zipcode,
       CASE WHEN regexp_replace(fips_code, '\.0$', '') = '' THEN NULL
            WHEN length(regexp_replace(fips_code, '\.0$', '')) < 5
            THEN lpad(regexp_replace(fips_code, '\.0$', ''), 5, '0')
            ELSE regexp_replace(fips_code, '\.0$', '') END AS fips_code,
       CAST(regexp_extract(geocoded_hospital_address, '^\s*POINT\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$', 1) AS DOUBLE) AS longitude,
       CAST(regexp_extract(geocoded_hospital_address, '^\s*POINT\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$', 2) AS DOUBLE) AS latitude,
       CAST(strptime(collection_week, '%Y-%m-%d') AS DATE) AS collection_week,
       CASE WHEN all_adult_hospital_beds_7_day_avg IS NULL OR all_adult_hospital_beds_7_day_avg IN ('', 'NA', 'N/A', 'nan', 'NaN', 'null', 'NULL', 'None', '#N/A', '<NA>') THEN NULL
            WHEN CAST(all_adult_hospital_beds_7_day_avg AS DOUBLE) = -999999 THEN NULL
            ELSE CAST(all_adult_hospital_beds_7_day_avg AS DOUBLE) END AS adult_beds_available_avg,
       CASE WHEN all_pediatric_inpatient_beds_7_day_avg IS NULL OR all_pediatric_inpatient_beds_7_day_avg IN ('', 'NA', 'N/A', 'nan', 'NaN', 'null', 'NULL', 'None', '#N/A', '<NA>') THEN NULL
            WHEN CAST(all_pediatric_inpatient_beds_7_day_avg AS DOUBLE) = -999999 THEN NULL
            ELSE CAST(all_pediatric_inpatient_beds_7_day_avg AS DOUBLE) END AS pediatric_beds_available_avg,
       CASE WHEN all_adult_hospital_inpatient_bed_occupied_7_day_avg IS NULL OR all_adult_hospital_inpatient_bed_occupied_7_day_avg IN ('', 'NA', 'N/A', 'nan', 'NaN', 'null', 'NULL', 'None', '#N/A', '<NA>') THEN NULL
            WHEN CAST(all_adult_hospital_inpatient_bed_occupied_7_day_avg AS DOUBLE) = -999999 THEN NULL
            ELSE CAST(all_adult_hospital_inpatient_bed_occupied_7_day_avg AS DOUBLE) END AS adult_beds_occupied_avg,
       CASE WHEN all_pediatric_inpatient_bed_occupied_7_day_avg IS NULL OR all_pediatric_inpatient_bed_occupied_7_day_avg IN ('', 'NA', 'N/A', 'nan', 'NaN', 'null', 'NULL', 'None', '#N/A', '<NA>') THEN NULL
            WHEN CAST(all_pediatric_inpatient_bed_occupied_7_day_avg AS DOUBLE) = -999999 THEN NULL
            ELSE CAST(all_pediatric_inpatient_bed_occupied_7_day_avg AS DOUBLE) END AS pediatric_beds_occupied_avg,
       CASE WHEN total_icu_beds_7_day_avg IS NULL OR total_icu_beds_7_day_avg IN ('', 'NA', 'N/A', 'nan', 'NaN', 'null', 'NULL', 'None', '#N/A', '<NA>') THEN NULL
            WHEN CAST(total_icu_beds_7_day_avg AS DOUBLE) = -999999 THEN NULL
            ELSE CAST(total_icu_beds_7_day_avg AS DOUBLE) END AS icu_beds_available_avg,
       CASE WHEN icu_beds_used_7_day_avg IS NULL OR icu_beds_used_7_day_avg IN ('', 'NA', 'N/A', 'nan', 'NaN', 'null', 'NULL', 'None', '#N/A', '<NA>') THEN NULL
            WHEN CAST(icu_beds_used_7_day_avg AS DOUBLE) = -999999 THEN NULL
            ELSE CAST(icu_beds_used_7_day_avg AS DOUBLE) END AS icu_beds_occupied_avg,
       CASE WHEN inpatient_beds_used_covid_7_day_avg IS NULL OR inpatient_beds_used_covid_7_day_avg IN ('', 'NA', 'N/A', 'nan', 'NaN', 'null', 'NULL', 'None', '#N/A', '<NA>') THEN NULL
            WHEN CAST(inpatient_beds_used_covid_7_day_avg AS DOUBLE) = -999999 THEN NULL
            ELSE CAST(inpatient_beds_used_covid_7_day_avg AS DOUBLE) END AS confirmed_covid_hospitalized_avg,
       CASE WHEN staffed_icu_adult_patients_confirmed_covid_7_day_avg IS NULL OR staffed_icu_adult_patients_confirmed_covid_7_day_avg IN ('', 'NA', 'N/A', 'nan', 'NaN', 'null', 'NULL', 'None', '#N/A', '<NA>') THEN NULL
            WHEN CAST(staffed_icu_adult_patients_confirmed_covid_7_day_avg AS DOUBLE) = -999999 THEN NULL
            ELSE CAST(staffed_icu_adult_patients_confirmed_covid_7_day_avg AS DOUBLE) END AS confirmed_covid_icu_avg
    FROM capacity_feed
),
judged AS (
    SELECT *, CASE WHEN icu_beds_occupied_avg > icu_beds_available_avg THEN 'ICU occupied > available' WHEN adult_beds_occupied_avg > adult_beds_available_avg THEN 'Adult beds occupied > available' WHEN pediatric_beds_occupied_avg > pediatric_beds_available_avg THEN 'Pediatric beds occupied > available' WHEN confirmed_covid_icu_avg > confirmed_covid_hospitalized_avg THEN 'COVID ICU > COVID hospitalized' END AS reason,
           CASE WHEN icu_beds_occupied_avg > icu_beds_available_avg THEN icu_beds_occupied_avg WHEN adult_beds_occupied_avg > adult_beds_available_avg THEN adult_beds_occupied_avg WHEN pediatric_beds_occupied_avg > pediatric_beds_available_avg THEN pediatric_beds_occupied_avg WHEN confirmed_covid_icu_avg > confirmed_covid_hospitalized_avg THEN confirmed_covid_icu_avg END AS observed,
           CASE WHEN icu_beds_occupied_avg > icu_beds_available_avg THEN icu_beds_available_avg WHEN adult_beds_occupied_avg > adult_beds_available_avg THEN adult_beds_available_avg WHEN pediatric_beds_occupied_avg > pediatric_beds_available_avg THEN pediatric_beds_available_avg WHEN confirmed_covid_icu_avg > confirmed_covid_hospitalized_avg THEN confirmed_covid_hospitalized_avg END AS bound
    FROM clean
),
acc AS (SELECT * FROM judged WHERE reason IS NULL),
wk AS (SELECT DISTINCT hospital_pk, collection_week, true AS stored FROM weekly_logs),
g AS (SELECT source_file, hospital_pk, collection_week, count(*) AS n FROM acc GROUP BY ALL),
first_line AS (
    SELECT DISTINCT ON (source_file, hospital_pk) source_file, hospital_pk, hospital_name, zipcode, fips_code
    FROM clean ORDER BY source_file, hospital_pk, source_row
),
added AS (
    SELECT DISTINCT source_file, zipcode FROM clean c
    WHERE zipcode IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM locations l WHERE l.zipcode = c.zipcode)
),
checks AS (
    SELECT g.source_file, 'weekly primary key' AS check_name,
           sum(CASE WHEN g.n > 1 OR wk.stored THEN g.n ELSE 0 END) AS n_rows
    FROM g LEFT JOIN wk ON wk.hospital_pk = g.hospital_pk AND wk.collection_week = g.collection_week
    GROUP BY g.source_file
    UNION ALL
    SELECT source_file, 'weekly values', count(*) FILTER (WHERE adult_beds_available_avg < 0 OR pediatric_beds_available_avg < 0 OR adult_beds_occupied_avg < 0 OR pediatric_beds_occupied_avg < 0 OR icu_beds_available_avg < 0 OR icu_beds_occupied_avg < 0 OR confirmed_covid_hospitalized_avg < 0 OR confirmed_covid_icu_avg < 0) FROM acc GROUP BY source_file
    UNION ALL
    SELECT f.source_file, 'hospital foreign key', count(*)
    FROM first_line f
    WHERE f.zipcode IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM locations l WHERE l.zipcode = f.zipcode)
      AND NOT EXISTS (SELECT 1 FROM added a WHERE a.source_file = f.source_file AND a.zipcode = f.zipcode)
    GROUP BY f.source_file
    UNION ALL
    SELECT source_file, 'hospital not null',
           count(*) FILTER (WHERE hospital_name IS NULL OR zipcode IS NULL OR hospital_pk IS NULL)
    FROM first_line GROUP BY source_file
    UNION ALL
    SELECT source_file, 'code length', count(*) FROM (
        SELECT source_file FROM first_line WHERE length(zipcode) > 5 OR length(fips_code) > 5
        UNION ALL
        SELECT source_file FROM added WHERE length(zipcode) > 5
    ) GROUP BY source_file
),
refused AS (SELECT DISTINCT source_file FROM checks WHERE n_rows > 0),
chosen AS (
    SELECT f.file_name FROM feed_files f
    WHERE f.feed = 'hhs'
      AND EXISTS (SELECT 1 FROM clean c WHERE c.source_file = f.file_name)
      AND NOT EXISTS (SELECT 1 FROM refused r WHERE r.source_file = f.file_name)
    ORDER BY f.arrived_at, f.file_name LIMIT 1
)
SELECT hospital_pk, collection_week, adult_beds_available_avg, pediatric_beds_available_avg, adult_beds_occupied_avg, pediatric_beds_occupied_avg, icu_beds_available_avg, icu_beds_occupied_avg, confirmed_covid_hospitalized_avg, confirmed_covid_icu_avg FROM acc WHERE source_file = (SELECT file_name FROM chosen)

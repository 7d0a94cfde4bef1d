-- Counters of loading the first waiting file on the given tables.
WITH first_file AS (SELECT file_name, feed FROM feed_files ORDER BY arrived_at, file_name LIMIT 1),
clean AS (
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
qclean AS (
    SELECT q.source_file, q.source_row,
           nullif(facility_id, '') AS hospital_pk,
           nullif(facility_name, '') AS hospital_name,
           nullif(address, '') AS address,
           nullif(city, '') AS city,
           nullif(state, '') AS state,
           CASE WHEN zip_code = '' THEN NULL WHEN length(zip_code) < 5 THEN lpad(zip_code, 5, '0')
                ELSE zip_code END AS zipcode,
           nullif(hospital_type, '') AS type_of_hospital,
           nullif(hospital_ownership, '') AS type_of_ownership,
           CASE lower(regexp_replace(emergency_services, '^\s+|\s+$', '', 'g'))
                WHEN 'yes' THEN true WHEN 'no' THEN false END AS emergency_services,
           CASE WHEN regexp_replace(hospital_overall_rating, '^\s+|\s+$', '', 'g') IN ('1', '2', '3', '4', '5')
                THEN regexp_replace(hospital_overall_rating, '^\s+|\s+$', '', 'g')
                ELSE 'Not Available' END AS quality_rating,
           coalesce(f.date_arg,
                    make_date(CAST(split_part(f.file_name, '-', 2) AS INTEGER),
                              CAST(substr(split_part(f.file_name, '-', 3), 1, 2) AS INTEGER), 15))
               AS date_updated
    FROM quality_feed q
    LEFT JOIN feed_files f ON f.file_name = q.source_file
),
lines AS (
    SELECT source_row, zipcode, state, city, hospital_pk, hospital_name, address,
           longitude, latitude, fips_code, reason
    FROM judged
    WHERE source_file = (SELECT file_name FROM first_file) AND (SELECT feed FROM first_file) = 'hhs'
    UNION ALL
    SELECT source_row, zipcode, state, city, hospital_pk, hospital_name, address,
           CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
    FROM qclean
    WHERE source_file = (SELECT file_name FROM first_file) AND (SELECT feed FROM first_file) = 'quality'
),
first_line AS (SELECT DISTINCT ON (hospital_pk) * FROM lines ORDER BY hospital_pk, source_row),
combos AS (
    SELECT zipcode, state, city FROM lines l
    WHERE NOT EXISTS (SELECT 1 FROM locations x WHERE x.zipcode = l.zipcode)
    GROUP BY zipcode, state, city
)
SELECT
    (SELECT count(*) FROM lines) AS rows_read,
    (SELECT count(DISTINCT zipcode) FROM combos
     WHERE zipcode IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL) AS locations_inserted,
    (SELECT count(*) FROM combos WHERE zipcode IS NULL OR state IS NULL OR city IS NULL) AS locations_skipped,
    (SELECT count(*) FROM first_line f
     WHERE NOT EXISTS (SELECT 1 FROM hospital h WHERE h.hospital_pk = f.hospital_pk)) AS hospitals_inserted,
    (SELECT count(*) FROM first_line f JOIN hospital h ON h.hospital_pk = f.hospital_pk
     WHERE f.hospital_name IS DISTINCT FROM h.hospital_name
        OR f.address IS DISTINCT FROM h.address
        OR f.zipcode IS DISTINCT FROM h.zipcode
        OR ((SELECT feed FROM first_file) = 'hhs'
            AND (f.longitude IS DISTINCT FROM h.longitude
                 OR f.latitude IS DISTINCT FROM h.latitude
                 OR f.fips_code IS DISTINCT FROM h.fips_code))) AS hospitals_updated,
    (SELECT count(*) FROM lines WHERE reason IS NULL) AS facts_inserted,
    (SELECT count(*) FROM lines WHERE reason IS NOT NULL) AS facts_skipped

-- Stored hospitals whose feed values differ, naming the columns.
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
ordered AS (
    SELECT c.*, f.arrived_at
    FROM clean c LEFT JOIN feed_files f ON f.file_name = c.source_file
),
deduped AS (
    SELECT DISTINCT ON (hospital_pk) hospital_pk, hospital_name, address, longitude, latitude,
           fips_code, zipcode
    FROM ordered
    ORDER BY hospital_pk, arrived_at DESC, source_file DESC, source_row ASC
),
cmp AS (
    SELECT d.hospital_pk, list_filter([CASE WHEN d.hospital_name IS DISTINCT FROM h.hospital_name THEN 'hospital_name' END, CASE WHEN d.address IS DISTINCT FROM h.address THEN 'address' END, CASE WHEN d.longitude IS DISTINCT FROM h.longitude THEN 'longitude' END, CASE WHEN d.latitude IS DISTINCT FROM h.latitude THEN 'latitude' END, CASE WHEN d.fips_code IS DISTINCT FROM h.fips_code THEN 'fips_code' END, CASE WHEN d.zipcode IS DISTINCT FROM h.zipcode THEN 'zipcode' END], lambda x: x IS NOT NULL) AS changed
    FROM deduped d JOIN hospital h ON h.hospital_pk = d.hospital_pk
)
SELECT hospital_pk, changed FROM cmp WHERE len(changed) > 0

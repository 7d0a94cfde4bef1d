-- Rows appended by loading the earliest-arriving quality release that the gate accepts.
WITH qclean AS (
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
qk AS (SELECT DISTINCT hospital_pk, date_updated, true AS stored FROM hospital_quality),
g AS (SELECT source_file, hospital_pk, date_updated, count(*) AS n FROM qclean GROUP BY ALL),
first_line AS (
    SELECT DISTINCT ON (q.source_file, q.hospital_pk) q.source_file, q.hospital_pk, q.hospital_name, q.zipcode,
           h.fips_code
    FROM qclean q LEFT JOIN hospital h ON h.hospital_pk = q.hospital_pk
    ORDER BY q.source_file, q.hospital_pk, q.source_row
),
added AS (
    SELECT DISTINCT source_file, zipcode FROM qclean c
    WHERE zipcode IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM locations l WHERE l.zipcode = c.zipcode)
),
checks AS (
    SELECT g.source_file, sum(CASE WHEN g.n > 1 OR qk.stored THEN g.n ELSE 0 END) AS n_rows
    FROM g LEFT JOIN qk ON qk.hospital_pk = g.hospital_pk AND qk.date_updated = g.date_updated
    GROUP BY g.source_file
    UNION ALL
    SELECT source_file, count(*) FILTER (WHERE hospital_pk IS NULL OR date_updated IS NULL OR quality_rating IS NULL)
    FROM qclean GROUP BY source_file
    UNION ALL
    SELECT f.source_file, count(*) FROM first_line f
    WHERE f.zipcode IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM locations l WHERE l.zipcode = f.zipcode)
      AND NOT EXISTS (SELECT 1 FROM added a WHERE a.source_file = f.source_file AND a.zipcode = f.zipcode)
    GROUP BY f.source_file
    UNION ALL
    SELECT source_file, count(*) FILTER (WHERE hospital_name IS NULL OR zipcode IS NULL OR hospital_pk IS NULL)
    FROM first_line GROUP BY source_file
    UNION ALL
    SELECT source_file, count(*) FROM (
        SELECT source_file FROM first_line WHERE length(zipcode) > 5 OR length(fips_code) > 5
        UNION ALL
        SELECT source_file FROM added WHERE length(zipcode) > 5
    ) GROUP BY source_file
),
refused AS (SELECT DISTINCT source_file FROM checks WHERE n_rows > 0),
chosen AS (
    SELECT f.file_name FROM feed_files f
    WHERE f.feed = 'quality'
      AND EXISTS (SELECT 1 FROM qclean c WHERE c.source_file = f.file_name)
      AND NOT EXISTS (SELECT 1 FROM refused r WHERE r.source_file = f.file_name)
    ORDER BY f.arrived_at, f.file_name LIMIT 1
)
SELECT hospital_pk, date_updated, quality_rating, type_of_hospital, type_of_ownership, emergency_services
FROM qclean WHERE source_file = (SELECT file_name FROM chosen)

-- Every quality release line in stored names and types.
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
)
SELECT * FROM qclean

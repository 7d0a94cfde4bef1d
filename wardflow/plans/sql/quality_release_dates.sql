-- The release date that applies to each quality file.
SELECT file_name,
       coalesce(date_arg, make_date(CAST(split_part(file_name, '-', 2) AS INTEGER),
                                    CAST(substr(split_part(file_name, '-', 3), 1, 2) AS INTEGER), 15))
           AS date_updated,
       date_arg IS NULL AS from_name
FROM feed_files
WHERE feed = 'quality'

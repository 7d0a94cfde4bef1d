-- States ranked by adult occupancy in the newest week.
WITH ws AS (
    SELECT wl.*, l.state
    FROM weekly_logs wl
    JOIN hospital h ON wl.hospital_pk = h.hospital_pk
    JOIN locations l ON h.zipcode = l.zipcode
),
trend AS (
    SELECT state, collection_week,
       sum(CASE WHEN adult_beds_occupied_avg IS NOT NULL AND adult_beds_available_avg IS NOT NULL THEN adult_beds_occupied_avg END)
       / nullif(sum(CASE WHEN adult_beds_occupied_avg IS NOT NULL AND adult_beds_available_avg IS NOT NULL THEN adult_beds_available_avg END), 0) AS adult_occupancy,
       sum(CASE WHEN icu_beds_occupied_avg IS NOT NULL AND icu_beds_available_avg IS NOT NULL THEN icu_beds_occupied_avg END)
       / nullif(sum(CASE WHEN icu_beds_occupied_avg IS NOT NULL AND icu_beds_available_avg IS NOT NULL THEN icu_beds_available_avg END), 0) AS icu_occupancy,
       count(*) AS n_hospitals
    FROM ws GROUP BY state, collection_week
)
SELECT state, adult_occupancy, CAST(rank() OVER (ORDER BY adult_occupancy DESC) AS INTEGER) AS rank
FROM trend
WHERE collection_week = (SELECT max(collection_week) FROM weekly_logs) AND adult_occupancy IS NOT NULL

-- Adult beds per stored county code for the newest week.
SELECT h.fips_code, sum(w.adult_beds_available_avg) AS adult_available,
       sum(w.adult_beds_occupied_avg) AS adult_occupied, count(*) AS n_hospitals
FROM weekly_logs w JOIN hospital h ON h.hospital_pk = w.hospital_pk
WHERE w.collection_week = (SELECT max(collection_week) FROM weekly_logs)
GROUP BY h.fips_code

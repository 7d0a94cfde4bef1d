-- The ten hospitals with the most COVID inpatients in the newest week.
WITH top AS (
    SELECT hospital_pk, confirmed_covid_hospitalized_avg AS covid
    FROM weekly_logs
    WHERE collection_week = (SELECT max(collection_week) FROM weekly_logs) AND confirmed_covid_hospitalized_avg IS NOT NULL
    ORDER BY covid DESC, hospital_pk ASC
    LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY t.covid DESC, t.hospital_pk ASC) AS INTEGER) AS rank,
       t.hospital_pk, h.hospital_name, t.covid
FROM top t LEFT JOIN hospital h ON h.hospital_pk = t.hospital_pk

-- Runs of three or more consecutive weeks with ICU use at 90% or more.
WITH strained AS (
    SELECT DISTINCT hospital_pk, collection_week
    FROM weekly_logs
    WHERE icu_beds_available_avg > 0 AND icu_beds_occupied_avg / icu_beds_available_avg >= 0.9
),
starts AS (
    SELECT *, CASE WHEN datediff('day', lag(collection_week) OVER w, collection_week) = 7
                   THEN 0 ELSE 1 END AS starts_run
    FROM strained WINDOW w AS (PARTITION BY hospital_pk ORDER BY collection_week)
),
runs AS (
    SELECT *, sum(starts_run) OVER (PARTITION BY hospital_pk ORDER BY collection_week
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM starts
)
SELECT hospital_pk, min(collection_week) AS start_week, max(collection_week) AS end_week,
       CAST(count(*) AS INTEGER) AS n_weeks
FROM runs GROUP BY hospital_pk, run HAVING count(*) >= 3

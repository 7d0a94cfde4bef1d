-- Per hospital, the span of stored weeks and the weeks missing inside it.
WITH span AS (
    SELECT hospital_pk, min(collection_week) AS first_week, max(collection_week) AS last_week,
           count(*) AS n_reported
    FROM weekly_logs GROUP BY hospital_pk
)
SELECT s.hospital_pk, s.first_week, s.last_week, s.n_reported,
       CAST(floor(datediff('day', s.first_week, s.last_week) / 7) + 1
            - (SELECT count(DISTINCT w.collection_week) FROM weekly_logs w
               WHERE w.hospital_pk = s.hospital_pk
                 AND datediff('day', s.first_week, w.collection_week) % 7 = 0) AS BIGINT) AS n_missing
FROM span s

-- COVID inpatients per state and week with the change from the previous week.
WITH ws AS (
    SELECT wl.*, l.state
    FROM weekly_logs wl
    JOIN hospital h ON wl.hospital_pk = h.hospital_pk
    JOIN locations l ON h.zipcode = l.zipcode
),
pw AS (SELECT state, collection_week, sum(confirmed_covid_hospitalized_avg) AS covid FROM ws GROUP BY ALL),
seq AS (
    SELECT *, lag(collection_week) OVER w AS previous_week, lag(covid) OVER w AS previous_covid
    FROM pw WINDOW w AS (PARTITION BY state ORDER BY collection_week)
)
SELECT state, collection_week, covid, previous_week, previous_covid,
       covid - previous_covid AS change,
       (covid - previous_covid) / nullif(previous_covid, 0) AS pct_change
FROM seq

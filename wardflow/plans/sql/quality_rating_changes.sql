-- Stored ratings that differ from the previous release of the hospital.
WITH seq AS (
    SELECT hospital_pk, date_updated, quality_rating,
           lag(date_updated) OVER w AS previous_date, lag(quality_rating) OVER w AS previous_rating
    FROM hospital_quality WINDOW w AS (PARTITION BY hospital_pk ORDER BY date_updated)
)
SELECT * FROM seq
WHERE previous_date IS NOT NULL AND quality_rating IS DISTINCT FROM previous_rating

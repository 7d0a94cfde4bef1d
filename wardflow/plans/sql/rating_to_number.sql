-- Stored quality ratings as integers, Not Available as null.
SELECT hospital_pk, date_updated,
       CASE WHEN quality_rating IN ('1', '2', '3', '4', '5') THEN CAST(quality_rating AS INTEGER) END
           AS rating_number
FROM hospital_quality

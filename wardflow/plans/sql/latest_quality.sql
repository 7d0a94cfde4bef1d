-- The newest stored quality row of each hospital.
SELECT DISTINCT ON (hospital_pk)
       hospital_pk, date_updated, quality_rating, type_of_hospital,
       type_of_ownership, emergency_services
FROM hospital_quality
ORDER BY hospital_pk, date_updated DESC

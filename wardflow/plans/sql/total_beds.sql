-- Adult plus pediatric plus ICU beds for every stored hospital-week.
SELECT hospital_pk, collection_week,
       adult_beds_available_avg + pediatric_beds_available_avg + icu_beds_available_avg AS total_available,
       adult_beds_occupied_avg + pediatric_beds_occupied_avg + icu_beds_occupied_avg AS total_occupied
FROM weekly_logs

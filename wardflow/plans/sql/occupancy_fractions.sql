-- Share of beds in use for every stored hospital-week.
SELECT hospital_pk, collection_week,
       adult_beds_occupied_avg / nullif(adult_beds_available_avg, 0) AS adult,
       pediatric_beds_occupied_avg / nullif(pediatric_beds_available_avg, 0) AS pediatric,
       icu_beds_occupied_avg / nullif(icu_beds_available_avg, 0) AS icu,
       (adult_beds_occupied_avg + pediatric_beds_occupied_avg + icu_beds_occupied_avg)
       / nullif(adult_beds_available_avg + pediatric_beds_available_avg + icu_beds_available_avg, 0) AS total
FROM weekly_logs

-- Groups of identical lines within one weekly file.
SELECT source_file, min(source_row) AS first_row, hospital_pk, collection_week, count(*) AS n_copies
FROM capacity_feed
GROUP BY source_file, hospital_pk, state, hospital_name, address, city, zip, fips_code, geocoded_hospital_address, collection_week, all_adult_hospital_beds_7_day_avg, all_pediatric_inpatient_beds_7_day_avg, all_adult_hospital_inpatient_bed_occupied_7_day_avg, all_pediatric_inpatient_bed_occupied_7_day_avg, total_icu_beds_7_day_avg, icu_beds_used_7_day_avg, inpatient_beds_used_covid_7_day_avg, staffed_icu_adult_patients_confirmed_covid_7_day_avg
HAVING count(*) > 1

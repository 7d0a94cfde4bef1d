-- Rows referring to a ZIP or hospital that is not stored.
SELECT 'hospital' AS table_name, 'zipcode references locations' AS check_name,
       count(*) AS n_rows
FROM hospital h WHERE zipcode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM locations l WHERE l.zipcode = h.zipcode)
UNION ALL
SELECT 'weekly_logs', 'hospital_pk references hospital', count(*)
FROM weekly_logs w WHERE hospital_pk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hospital h WHERE h.hospital_pk = w.hospital_pk)
UNION ALL
SELECT 'hospital_quality', 'hospital_pk references hospital', count(*)
FROM hospital_quality q WHERE hospital_pk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hospital h WHERE h.hospital_pk = q.hospital_pk)

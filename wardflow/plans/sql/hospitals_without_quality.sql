-- Stored hospitals that have no quality row.
SELECT h.hospital_pk, l.state
FROM hospital h LEFT JOIN locations l ON l.zipcode = h.zipcode
WHERE NOT EXISTS (SELECT 1 FROM hospital_quality q WHERE q.hospital_pk = h.hospital_pk)

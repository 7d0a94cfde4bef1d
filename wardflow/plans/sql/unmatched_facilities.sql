-- Ids present in only one of the two feeds.
SELECT hospital_pk, 'capacity_only' AS side, count(*) AS n_lines
FROM capacity_feed c
WHERE NOT EXISTS (SELECT 1 FROM quality_feed q WHERE q.facility_id = c.hospital_pk)
  AND NOT EXISTS (SELECT 1 FROM hospital_quality h WHERE h.hospital_pk = c.hospital_pk)
GROUP BY hospital_pk
UNION ALL
SELECT facility_id AS hospital_pk, 'quality_only' AS side, count(*) AS n_lines
FROM quality_feed q
WHERE NOT EXISTS (SELECT 1 FROM capacity_feed c WHERE c.hospital_pk = q.facility_id)
  AND NOT EXISTS (SELECT 1 FROM weekly_logs w WHERE w.hospital_pk = q.facility_id)
GROUP BY facility_id

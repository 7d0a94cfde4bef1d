-- Each stored hospital with the city, state and ZIP of its stored location.
SELECT h.hospital_pk, h.hospital_name, h.address, l.city, l.state, h.zipcode
FROM hospital h
JOIN locations l ON h.zipcode = l.zipcode

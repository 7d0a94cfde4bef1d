-- States present in locations, ascending.
SELECT DISTINCT state FROM locations ORDER BY state

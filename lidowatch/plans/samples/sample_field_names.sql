-- The 16 sample fields with their place in a file.
SELECT column_name AS field, row_number() OVER () AS place
FROM (DESCRIBE SELECT * EXCLUDE (site_id) FROM water_samples)

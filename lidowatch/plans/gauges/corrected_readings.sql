-- The last usable reading of each series and instant.
-- uses: typed_readings
SELECT * FROM typed_readings WHERE instant IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, prefix, instant ORDER BY reading_id DESC) = 1

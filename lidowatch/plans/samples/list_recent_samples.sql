-- uses: fill_placeholders
WITH from_the_end AS (
    SELECT * REPLACE (max(pos) OVER (PARTITION BY site_id) - pos + 1 AS pos) FROM fill_placeholders
)
SELECT * FROM from_the_end WHERE pos <= 10

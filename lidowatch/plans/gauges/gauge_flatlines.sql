-- uses: corrected_readings
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, prefix ORDER BY instant)
              - row_number() OVER (PARTITION BY site_id, prefix, value ORDER BY instant) AS stretch
    FROM corrected_readings
)
SELECT site_id, prefix, min(instant) AS started_at, max(instant) AS ended_at, count(*) AS readings, value
FROM numbered GROUP BY site_id, prefix, value, stretch
HAVING readings >= 4 AND ended_at >= started_at + INTERVAL 6 HOURS

-- uses: corrected_readings
WITH steps AS (
    SELECT site_id, prefix, instant AS last_seen,
           lead(instant) OVER (PARTITION BY site_id, prefix ORDER BY instant) AS resumed_at,
           (epoch_us(coalesce(resumed_at, max(instant) OVER ())) - epoch_us(instant)) / 60e6 AS minutes
    FROM corrected_readings
)
SELECT * FROM steps WHERE minutes > 180

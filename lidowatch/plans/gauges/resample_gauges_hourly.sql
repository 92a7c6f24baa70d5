-- uses: corrected_readings
WITH grid AS (
    SELECT site_id, prefix,
           unnest(generate_series(date_trunc('hour', min(instant)), max(instant), INTERVAL 1 HOUR)) AS hour_utc
    FROM corrected_readings GROUP BY site_id, prefix
),
bracketed AS (
    SELECT grid.*, earlier.value AS low, later.value AS high,
           epoch_us(hour_utc) - epoch_us(earlier.instant) AS elapsed,
           epoch_us(later.instant) - epoch_us(earlier.instant) AS pause
    FROM grid
    ASOF JOIN corrected_readings AS earlier
        ON earlier.site_id = grid.site_id AND earlier.prefix = grid.prefix AND earlier.instant <= hour_utc
    ASOF JOIN corrected_readings AS later
        ON later.site_id = grid.site_id AND later.prefix = grid.prefix AND later.instant >= hour_utc
)
SELECT site_id, prefix, hour_utc,
       CASE WHEN pause = 0 THEN low
            WHEN pause <= 6 * 3600e6 THEN low + (high - low) * (elapsed / pause) END AS value,
       CASE WHEN pause = 0 THEN 'observed' WHEN pause <= 6 * 3600e6 THEN 'interpolated' ELSE 'gap' END AS method
FROM bracketed

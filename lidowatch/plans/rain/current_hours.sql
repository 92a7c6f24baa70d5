-- One row per site and hour: the latest fetch, then the largest amount.
SELECT site_id, ts_local, precipitation, precipitation::DECIMAL(24, 9) AS amount
FROM weather_hourly WHERE ts_local IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site_id, ts_local ORDER BY fetched_at DESC, precipitation DESC NULLS LAST) = 1

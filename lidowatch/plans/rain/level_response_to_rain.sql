WITH rises AS (
    SELECT today.site_id, today.day, unnest([0, 1, 2, 3]) AS lag_days,
           (today.level_mean::DECIMAL(24, 9) - yesterday.level_mean::DECIMAL(24, 9))::DOUBLE AS rise
    FROM site_history AS today
    JOIN site_history AS yesterday ON yesterday.site_id = today.site_id AND yesterday.day = today.day - 1
)
SELECT rises.site_id, lag_days, count(*) AS pairs,
       CASE WHEN count(DISTINCT rise) > 1 AND count(DISTINCT precip_mm) > 1
            THEN corr(rise, precip_mm) END AS correlation,
       CASE WHEN correlation IS NOT NULL THEN regr_slope(rise, precip_mm) END AS rise_per_mm
FROM rises JOIN site_history AS rain ON rain.site_id = rises.site_id AND rain.day = rises.day - lag_days
WHERE rise IS NOT NULL AND precip_mm IS NOT NULL
GROUP BY rises.site_id, lag_days HAVING pairs >= 30

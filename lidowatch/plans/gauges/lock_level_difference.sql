-- uses: corrected_readings
SELECT up.site_id, up.instant, up.value AS upstream_m, down.instant AS downstream_at,
       down.value AS downstream_m, up.value - down.value AS drop_m
FROM (FROM corrected_readings WHERE prefix = 'upstream_level') AS up
LEFT JOIN (FROM corrected_readings WHERE prefix = 'downstream_level') AS down
    ON down.site_id = up.site_id AND down.instant BETWEEN up.instant - INTERVAL 60 MINUTES AND up.instant
QUALIFY row_number() OVER (PARTITION BY up.site_id, up.instant ORDER BY down.instant DESC) = 1

-- uses: trailing_precipitation
WITH stored AS (
    SELECT site_id, day, temp_mean_c, discharge_mean, precip_72h_mm
    FROM site_history JOIN trailing_precipitation USING (site_id, day)
)
SELECT taken.site_id, taken.day, focus_ecoli, focus_enterococci,
       stored.day AS conditions_day, temp_mean_c, discharge_mean, precip_72h_mm,
       (taken.day - (
           SELECT max(day) FROM site_history WHERE site_id = taken.site_id AND day <= taken.day AND precip_mm >= 1
       ))::INTEGER AS days_since_rain
FROM water_samples AS taken
LEFT JOIN stored ON stored.site_id = taken.site_id AND stored.day BETWEEN taken.day - 3 AND taken.day
QUALIFY row_number() OVER (PARTITION BY taken.site_id, taken.day ORDER BY stored.day DESC) = 1

WITH points AS (
    SELECT site_id, taken.day, focus_temp_c AS water, avg(temp_mean_c::DECIMAL(24, 9)) AS air
    FROM water_samples AS taken JOIN site_history AS stored USING (site_id)
    WHERE focus_temp_c BETWEEN -5 AND 40 AND temp_mean_c IS NOT NULL
      AND stored.day BETWEEN taken.day - 6 AND taken.day
    GROUP BY ALL
),
lines AS (
    SELECT site_id, count(*) AS samples, regr_intercept(water, air) AS intercept, regr_slope(water, air) AS slope
    FROM points GROUP BY site_id HAVING samples >= 8 AND count(DISTINCT air) > 1
)
SELECT lines.*, sqrt(avg(pow(water - intercept - slope * air, 2))) AS rmse
FROM lines JOIN points USING (site_id) GROUP BY ALL

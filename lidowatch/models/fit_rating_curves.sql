-- uses: corrected_readings
WITH medians AS (
    SELECT site_id, median(value) FILTER (prefix = 'level') AS level,
           median(value) FILTER (prefix = 'discharge') AS discharge
    FROM corrected_readings GROUP BY site_id, date_trunc('hour', instant)
),
points AS (SELECT site_id, ln(level) AS x, ln(discharge) AS y FROM medians WHERE level > 0 AND discharge > 0),
lines AS (
    SELECT site_id, count(*) AS hours, regr_intercept(y, x) AS log_scale, regr_slope(y, x) AS exponent
    FROM points GROUP BY site_id HAVING hours >= 24 AND count(DISTINCT x) > 1
)
SELECT lines.*, sqrt(avg(pow(y - log_scale - exponent * x, 2))) AS rmse_log
FROM lines JOIN points USING (site_id) GROUP BY ALL

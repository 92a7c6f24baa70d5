-- uses: observed_days
WITH outcomes AS (
    SELECT (day - issued_at::DATE)::INTEGER AS lead_days, precipitation_probability_max AS chance,
           (seen.precipitation_sum >= 0.1)::INTEGER AS rained
    FROM (SELECT DISTINCT * FROM forecast_issues) JOIN observed_days AS seen USING (site_id, day)
)
SELECT lead_days, least(floor(chance / 10) * 10, 90)::INTEGER AS band, count(*) AS forecasts,
       avg(chance / 100) AS mean_probability, avg(rained) AS rain_share,
       avg(pow(chance / 100 - rained, 2)) AS brier
FROM outcomes WHERE lead_days BETWEEN 0 AND 6 AND chance BETWEEN 0 AND 100 AND rained IS NOT NULL
GROUP BY ALL

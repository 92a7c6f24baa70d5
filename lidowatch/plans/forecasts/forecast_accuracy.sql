-- uses: observed_days
WITH compared AS (
    SELECT site_id, (day - issued_at::DATE)::INTEGER AS lead_days,
           unnest(['precipitation_sum', 'temperature_2m_max', 'windspeed_10m_max']) AS measure,
           unnest([issue.precipitation_sum, issue.temperature_2m_max, issue.windspeed_10m_max]) AS expected,
           unnest([seen.precipitation_sum, seen.temperature_2m_max, seen.windspeed_10m_max]) AS observed
    FROM (SELECT DISTINCT * FROM forecast_issues) AS issue JOIN observed_days AS seen USING (site_id, day)
),
errors AS (SELECT *, expected::DECIMAL(24, 9) - observed::DECIMAL(24, 9) AS error FROM compared)
SELECT site_id, lead_days, measure, count(*) AS pairs, avg(error) AS bias, avg(abs(error)) AS mae,
       sqrt(avg(pow(error, 2))) AS rmse
FROM errors WHERE lead_days BETWEEN 0 AND 6 AND error IS NOT NULL GROUP BY ALL

-- uses: observed_days
WITH compared AS (
    SELECT site_id, day, unnest(['precip_mm', 'temp_max_c', 'wind_max_kmh']) AS measure,
           unnest([precip_mm, temp_max_c, wind_max_kmh]) AS stored_value,
           unnest([precipitation_sum, temperature_2m_max, windspeed_10m_max]) AS final_value
    FROM site_history JOIN observed_days USING (site_id, day)
)
SELECT *, final_value - stored_value AS difference FROM compared
WHERE final_value IS NOT NULL AND final_value IS DISTINCT FROM stored_value

-- uses: judged_payloads, scan_weather_daily, scan_weather_hourly
WITH last_answers AS (
    SELECT max(payload_id) FROM judged_payloads
    WHERE kind = 'weather' AND status = 'sound' GROUP BY site_id, issued_on
),
peaks AS (SELECT payload_id, day, max(precipitation) AS peak FROM scan_weather_hourly GROUP BY ALL)
SELECT site_id, issued_on, day,
       precipitation_sum AS precip_mm, precipitation_hours AS precip_hours, rain_sum AS rain_mm,
       snowfall_sum AS snow_cm, showers_sum AS showers_mm, temperature_2m_max AS temp_max_c,
       temperature_2m_min AS temp_min_c, temperature_2m_mean AS temp_mean_c,
       windspeed_10m_max AS wind_max_kmh, winddirection_10m_dominant AS wind_dir_deg, uv_index_max,
       printf('%.2f', sunshine_duration / 3600)::DOUBLE AS sunshine_hours,
       cloudcover_mean AS cloud_pct, peak AS precip_peak_mm_h
FROM scan_weather_daily LEFT JOIN peaks USING (payload_id, day)
WHERE payload_id IN (FROM last_answers)
QUALIFY row_number() OVER (PARTITION BY payload_id, day ORDER BY pos) = 1

-- uses: judged_payloads, scan_forecast
WITH newest AS (
    SELECT payload_id FROM judged_payloads WHERE kind = 'forecast' AND status = 'sound'
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY issued_on DESC, payload_id DESC) = 1
)
SELECT site_id, day, issued_on, temperature_2m_max AS temp_max_c, temperature_2m_min AS temp_min_c,
       temperature_2m_mean AS temp_mean_c, precipitation_sum AS precip_mm,
       precipitation_probability_max AS precip_prob_pct, windspeed_10m_max AS wind_max_kmh,
       coalesce(['N', 'NO', 'O', 'ZO', 'Z', 'ZW', 'W', 'NW'][
           (round_even(winddirection_10m_dominant / 45, 0)::BIGINT % 8 + 8) % 8 + 1], '') AS wind_dir_label,
       uv_index_max, printf('%.1f', nullif(sunshine_duration, 0) / 3600)::DOUBLE AS sunshine_hours,
       cloudcover_mean AS cloud_pct, weathercode AS weather_code
FROM scan_forecast
WHERE payload_id IN (FROM newest) AND lead_days BETWEEN 0 AND 6
QUALIFY row_number() OVER (PARTITION BY site_id, day ORDER BY pos) = 1

-- The forecast list of the documents that are published from the stored tables.
-- uses: filter_forecast_horizon
SELECT site_id, day, temperature_2m_max AS temp_max_c, temperature_2m_min AS temp_min_c,
       temperature_2m_mean AS temp_mean_c, precipitation_sum AS precip_mm,
       precipitation_probability_max AS precip_prob_pct, windspeed_10m_max AS wind_max_kmh,
       coalesce(['N', 'NO', 'O', 'ZO', 'Z', 'ZW', 'W', 'NW'][
           (round_even(winddirection_10m_dominant / 45, 0)::BIGINT % 8 + 8) % 8 + 1], '') AS wind_dir_label,
       uv_index_max, printf('%.1f', nullif(sunshine_duration, 0) / 3600)::DOUBLE AS sunshine_hours,
       cloudcover_mean AS cloud_pct, weathercode AS weather_code
FROM filter_forecast_horizon

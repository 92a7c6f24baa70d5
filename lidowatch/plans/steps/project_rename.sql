SELECT DISTINCT site_id, day, fetched_at,
       precipitation_sum AS precip_mm, precipitation_hours AS precip_hours, rain_sum AS rain_mm,
       snowfall_sum AS snow_cm, showers_sum AS showers_mm, temperature_2m_max AS temp_max_c,
       temperature_2m_min AS temp_min_c, temperature_2m_mean AS temp_mean_c,
       windspeed_10m_max AS wind_max_kmh, winddirection_10m_dominant AS wind_dir_deg, uv_index_max,
       printf('%.2f', sunshine_duration / 3600)::DOUBLE AS sunshine_hours, cloudcover_mean AS cloud_pct
FROM weather_daily

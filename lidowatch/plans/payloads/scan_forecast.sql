-- uses: daily_payload_entries
SELECT payload_id, pos, site_id, issued_on, day, (day - issued_on)::INTEGER AS lead_days,
       entry.precipitation_sum, entry.precipitation_probability_max,
       entry.temperature_2m_max, entry.temperature_2m_min, entry.temperature_2m_mean,
       entry.windspeed_10m_max, entry.winddirection_10m_dominant, entry.uv_index_max,
       entry.sunshine_duration, entry.cloudcover_mean, entry.weathercode::INTEGER AS weathercode
FROM daily_payload_entries WHERE kind = 'forecast'

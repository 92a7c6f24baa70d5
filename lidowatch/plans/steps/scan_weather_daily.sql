-- uses: daily_payload_entries
SELECT payload_id, pos, site_id, issued_on, day,
       entry.precipitation_sum, entry.precipitation_hours, entry.rain_sum, entry.snowfall_sum,
       entry.showers_sum, entry.temperature_2m_max, entry.temperature_2m_min, entry.temperature_2m_mean,
       entry.windspeed_10m_max, entry.winddirection_10m_dominant, entry.uv_index_max,
       entry.sunshine_duration, entry.cloudcover_mean
FROM daily_payload_entries WHERE kind = 'weather'

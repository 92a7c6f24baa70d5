-- uses: missing_date_range
SELECT weather_hourly.* FROM weather_hourly JOIN missing_date_range USING (site_id)
WHERE ts_local >= start_day AND ts_local < end_day + 1

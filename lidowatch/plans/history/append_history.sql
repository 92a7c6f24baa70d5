-- uses: missing_date_range, join_hourly_peak, join_gauges
SELECT * FROM site_history
UNION ALL
SELECT join_hourly_peak.*, COLUMNS('(discharge|level)_m')
FROM join_hourly_peak JOIN join_gauges USING (site_id, day) JOIN missing_date_range USING (site_id)
WHERE day BETWEEN start_day AND end_day

-- uses: format_day
SELECT site_id, 'forecast' AS target, lat, lon, time_zone, 7 AS forecast_days FROM sites
UNION ALL BY NAME
SELECT site_id, 'gauge:' || prefix AS target, station, parameter,
       start_time AS range_from, end_time AS range_to
FROM format_day JOIN sites USING (site_id) JOIN series_config USING (site_id) WHERE gauge_access
UNION ALL BY NAME
SELECT site_id, 'weather' AS target, lat, lon, time_zone, start_date AS range_from, end_date AS range_to
FROM format_day JOIN sites USING (site_id)

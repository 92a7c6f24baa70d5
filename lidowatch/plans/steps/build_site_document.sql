-- uses: filter_forecast_horizon
SELECT site_id, DATE '2026-10-31' AS generated_on, name, lat, lon,
       (SELECT count(*) FROM site_history WHERE site_id = sites.site_id)::INTEGER AS daily_count,
       (SELECT count(*) FROM water_samples WHERE site_id = sites.site_id)::INTEGER AS sample_count,
       (SELECT count(*) FROM filter_forecast_horizon WHERE site_id = sites.site_id)::INTEGER AS forecast_count
FROM sites

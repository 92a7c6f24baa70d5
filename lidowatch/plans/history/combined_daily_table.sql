-- uses: trailing_precipitation, compass_label
SELECT site_history.*, precip_24h_mm, precip_48h_mm, precip_72h_mm,
       water_samples.* EXCLUDE (site_id, day), wind_dir_label
FROM site_history
JOIN trailing_precipitation USING (site_id, day)
JOIN compass_label USING (site_id, day)
LEFT JOIN water_samples USING (site_id, day)

-- uses: series_days
SELECT series_days.* REPLACE (CASE WHEN with_min THEN min_value END AS min_value)
FROM series_days JOIN series_config USING (site_id, prefix)

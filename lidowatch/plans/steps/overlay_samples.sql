-- uses: drop_overlaid_columns
SELECT * FROM drop_overlaid_columns LEFT JOIN water_samples USING (site_id, day)

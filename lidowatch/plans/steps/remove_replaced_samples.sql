-- uses: require_sample_date
SELECT * FROM water_samples ANTI JOIN require_sample_date USING (site_id, day)

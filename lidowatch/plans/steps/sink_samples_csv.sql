-- uses: export_samples_csv
SELECT site_id, pos, * EXCLUDE (site_id, pos) FROM export_samples_csv

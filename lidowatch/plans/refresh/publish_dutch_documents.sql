-- uses: combined_daily_table
SELECT * FROM combined_daily_table SEMI JOIN sites USING (site_id)

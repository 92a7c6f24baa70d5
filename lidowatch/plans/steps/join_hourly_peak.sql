-- uses: fetched_days, daily_peak
SELECT fetched_days.*, precip_peak_mm_h FROM fetched_days LEFT JOIN daily_peak USING (site_id, day)

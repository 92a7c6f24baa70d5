-- uses: fetched_days
SELECT * FROM site_history
UNION ALL BY NAME
SELECT * FROM fetched_days ANTI JOIN site_history USING (site_id, day)

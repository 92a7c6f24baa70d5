-- uses: fetched_days
SELECT * FROM site_history WHERE false UNION ALL BY NAME SELECT * FROM fetched_days

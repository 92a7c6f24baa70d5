-- uses: fetched_days
SELECT *, true AS is_stored FROM site_history
UNION ALL BY NAME
SELECT *, false AS is_stored FROM fetched_days

SELECT DISTINCT site_id, day, * EXCLUDE (site_id, day) FROM forecast_issues
QUALIFY issued_at = max(issued_at) OVER (PARTITION BY site_id) AND day - issued_at::DATE BETWEEN 0 AND 6

SELECT DISTINCT site_id, day, issued_at, sunshine_duration,
       printf('%.1f', nullif(sunshine_duration, 0) / 3600)::DOUBLE AS sunshine_hours
FROM forecast_issues

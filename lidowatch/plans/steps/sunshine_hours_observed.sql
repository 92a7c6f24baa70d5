SELECT DISTINCT site_id, day, fetched_at, sunshine_duration,
       printf('%.2f', sunshine_duration / 3600)::DOUBLE AS sunshine_hours
FROM weather_daily

-- The latest fetch of each site and day, if it was made after that day.
SELECT * FROM weather_daily
QUALIFY row_number() OVER (PARTITION BY site_id, day ORDER BY fetched_at DESC) = 1 AND fetched_at::DATE > day

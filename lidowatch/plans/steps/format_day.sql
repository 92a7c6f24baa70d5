-- uses: missing_date_range
SELECT site_id, strftime(start_day, '%Y-%m-%d') AS start_date, strftime(end_day, '%Y-%m-%d') AS end_date,
       start_date || 'T00:00:00' AS start_time, end_date || 'T23:59:59' AS end_time
FROM missing_date_range

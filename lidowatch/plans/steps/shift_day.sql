-- uses: high_water_mark
SELECT site_id, last_day, coalesce(last_day + 1, DATE '2026-10-31' - 89) AS start_day,
       DATE '2026-10-31' AS end_day
FROM sites LEFT JOIN high_water_mark USING (site_id)

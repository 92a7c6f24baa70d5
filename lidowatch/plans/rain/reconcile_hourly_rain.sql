-- uses: current_hours, fetched_days
WITH summed AS (
    SELECT site_id, ts_local::DATE AS day, sum(amount) AS total, count(amount) AS amounts
    FROM current_hours GROUP BY ALL
)
SELECT site_id, day, precip_mm AS daily_mm, total::DOUBLE AS hourly_mm, coalesce(amounts, 0)::INTEGER AS hours,
       CASE WHEN precip_mm IS NULL THEN 'no_daily'
            WHEN total IS NULL THEN 'no_hourly'
            WHEN abs(precip_mm::DECIMAL(24, 9) - total) <= 0.1 THEN 'match'
            WHEN amounts < 24 THEN 'incomplete'
            ELSE 'mismatch' END AS status
FROM fetched_days FULL JOIN summed USING (site_id, day)

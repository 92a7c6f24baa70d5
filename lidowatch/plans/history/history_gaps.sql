WITH gaps AS (
    SELECT site_id, day + 1 AS gap_start, lead(day) OVER (PARTITION BY site_id ORDER BY day) - 1 AS gap_end
    FROM site_history QUALIFY gap_end >= gap_start
)
SELECT *, (gap_end - gap_start + 1)::INTEGER AS missing_days,
       (SELECT count(DISTINCT day) FROM weather_daily
        WHERE site_id = gaps.site_id AND day BETWEEN gap_start AND gap_end)::INTEGER AS recoverable_days
FROM gaps

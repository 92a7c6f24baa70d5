-- uses: current_hours
WITH wet AS (
    SELECT *, epoch(ts_local - lag(ts_local) OVER (PARTITION BY site_id ORDER BY ts_local)) / 3600 AS pause
    FROM current_hours WHERE precipitation > 0
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 6) OVER (PARTITION BY site_id ORDER BY ts_local) AS event FROM wet
)
SELECT site_id, min(ts_local) AS started_at, max(ts_local) AS ended_at, count(*)::INTEGER AS wet_hours,
       sum(amount)::DOUBLE AS total_mm, max(precipitation) AS peak_mm_h,
       first(pause ORDER BY ts_local) AS hours_since_previous
FROM numbered GROUP BY site_id, event

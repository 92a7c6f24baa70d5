-- uses: run_summary, good_runs, import_published_history, import_sample_files
-- uses: load_weather_runs, load_gauge_runs
WITH candidates AS (
    SELECT * FROM import_published_history
    UNION ALL BY NAME
    SELECT * FROM load_weather_runs
    JOIN good_runs USING (site_id, issued_on)
    LEFT JOIN load_gauge_runs USING (site_id, issued_on, day)
),
days AS (
    SELECT * EXCLUDE (issued_on), precip_mm::DECIMAL(24, 9) * 10 AS tenths FROM candidates
    WHERE site_id IN (SELECT site_id FROM run_summary WHERE status = 'published')
    QUALIFY row_number() OVER (PARTITION BY site_id, day ORDER BY issued_on NULLS FIRST) = 1
),
samples AS (
    SELECT * FROM import_sample_files QUALIFY pos = max(pos) OVER (PARTITION BY site_id, day)
)
SELECT days.* EXCLUDE (tenths),
       round_even(tenths::DOUBLE, 0) / 10 AS precip_24h_mm,
       round_even(sum(tenths) OVER (by_day ROWS 1 PRECEDING)::DOUBLE, 0) / 10 AS precip_48h_mm,
       round_even(sum(tenths) OVER (by_day ROWS 2 PRECEDING)::DOUBLE, 0) / 10 AS precip_72h_mm,
       samples.* EXCLUDE (site_id, pos, day),
       coalesce(['N', 'NO', 'O', 'ZO', 'Z', 'ZW', 'W', 'NW'][
           (round_even(wind_dir_deg / 45, 0)::BIGINT % 8 + 8) % 8 + 1], '') AS wind_dir_label
FROM days LEFT JOIN samples USING (site_id, day)
WINDOW by_day AS (PARTITION BY site_id ORDER BY day)

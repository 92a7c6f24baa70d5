-- uses: series_days
WITH stored AS (
    SELECT site_id, day, unnest(['discharge', 'level', 'upstream_level', 'downstream_level']) AS prefix,
           unnest([[discharge_mean, discharge_max, discharge_min], [level_mean, level_max],
                   [upstream_level_mean, upstream_level_max],
                   [downstream_level_mean, downstream_level_max]]) AS figures
    FROM site_history
),
repaired AS (
    SELECT site_id, day, prefix, list_count(figures) = 0 AND mean_value IS NOT NULL AS is_repaired,
           if(is_repaired, [mean_value, max_value, min_value], figures) AS figures
    FROM stored LEFT JOIN series_days USING (site_id, day, prefix)
),
counted AS (
    SELECT * EXCLUDE (is_repaired),
           count(*) FILTER (is_repaired) OVER (PARTITION BY site_id, day)::INTEGER AS repaired_series
    FROM repaired
)
SELECT * EXCLUDE (level_min, upstream_level_min, downstream_level_min, repaired_series), repaired_series
FROM counted PIVOT (
    max(figures[1]) AS mean, max(figures[2]) AS max, max(figures[3]) AS min
    FOR prefix IN ('discharge', 'level', 'upstream_level', 'downstream_level'))

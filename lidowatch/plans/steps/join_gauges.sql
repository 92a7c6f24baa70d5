-- uses: fetched_days, series_days
WITH readable AS (
    SELECT site_id, day, prefix, mean_value, max_value, min_value
    FROM series_days JOIN series_config USING (site_id, prefix) JOIN sites USING (site_id)
    WHERE gauge_access
),
gauges AS (
    SELECT * EXCLUDE (level_min, upstream_level_min, downstream_level_min)
    FROM readable PIVOT (
        max(mean_value) AS mean, max(max_value) AS max, max(min_value) AS min
        FOR prefix IN ('discharge', 'level', 'upstream_level', 'downstream_level'))
)
SELECT * FROM fetched_days LEFT JOIN gauges USING (site_id, day)

-- uses: typed_readings, corrected_readings
WITH days AS (
    SELECT DISTINCT site_id, day FROM typed_readings
    WHERE instant IS NOT NULL AND prefix IN ('discharge', 'level', 'upstream_level', 'downstream_level')
),
counted AS (
    SELECT site_id, day, prefix, round_even(sum(thousandths)::DOUBLE / count(*), 0) / 1000 AS mean_value,
           round_even(max(thousandths)::DOUBLE, 0) / 1000 AS max_value,
           round_even(min(thousandths)::DOUBLE, 0) / 1000 AS min_value
    FROM corrected_readings GROUP BY site_id, day, prefix
),
wide AS (
    SELECT * EXCLUDE (level_min, upstream_level_min, downstream_level_min)
    FROM counted PIVOT (
        max(mean_value) AS mean, max(max_value) AS max, max(min_value) AS min
        FOR prefix IN ('discharge', 'level', 'upstream_level', 'downstream_level'))
)
SELECT * FROM days LEFT JOIN wide USING (site_id, day)

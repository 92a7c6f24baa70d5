WITH days AS (
    SELECT *, site_history.day AS stored_day, water_samples.day AS sampled_day,
           strftime(day, '%Y') AS in_year, strftime(day, '%Y-%m') AS in_month
    FROM site_history FULL JOIN water_samples USING (site_id, day)
)
SELECT site_id, coalesce(in_month, in_year, 'all') AS period, count(stored_day) AS days,
       count(*) FILTER (precip_mm >= 1) AS wet_days, sum(precip_mm) AS precip_mm,
       avg(temp_mean_c) AS temp_mean_c, avg(discharge_mean) AS discharge_mean,
       count(sampled_day) AS samples, max(focus_ecoli) AS max_ecoli
FROM days GROUP BY site_id, ROLLUP (in_year, in_month)

-- uses: trailing_precipitation
SELECT site_id,
       CASE WHEN precip_72h_mm <= 0 THEN 'dry' WHEN precip_72h_mm < 5 THEN 'light'
            WHEN precip_72h_mm < 20 THEN 'moderate' ELSE 'heavy' END AS rain_class,
       count(*) AS samples, median(focus_ecoli) AS median_ecoli, max(focus_ecoli) AS max_ecoli,
       geomean(greatest(focus_ecoli, 1)) AS geometric_mean
FROM water_samples JOIN trailing_precipitation USING (site_id, day)
WHERE focus_ecoli >= 0 AND precip_72h_mm IS NOT NULL
GROUP BY site_id, rain_class

WITH counts AS (
    SELECT site_id, day AS sampled_on, unnest(['ecoli', 'enterococci']) AS germ,
           unnest([focus_ecoli, focus_enterococci]) AS colonies
    FROM water_samples
)
SELECT site_id, germ, (sampled_on - day)::INTEGER AS lag_days, count(*) AS pairs,
       CASE WHEN count(DISTINCT precip_mm) > 1 AND count(DISTINCT colonies) > 1
            THEN corr(precip_mm, ln(1 + colonies)) END AS correlation
FROM counts JOIN site_history USING (site_id)
WHERE colonies >= 0 AND precip_mm IS NOT NULL AND sampled_on - day BETWEEN 0 AND 5
GROUP BY site_id, germ, lag_days HAVING pairs >= 8

-- uses: published_entries
WITH compared AS (
    SELECT site_id, day, unnest(['focus_ecoli', 'focus_enterococci']) AS field,
           unnest([entry.focus_ecoli, entry.focus_enterococci]) AS written,
           unnest([water_samples.focus_ecoli, water_samples.focus_enterococci]) AS sampled
    FROM published_entries LEFT JOIN water_samples USING (site_id, day)
    QUALIFY pos = min(pos) OVER (PARTITION BY site_id, day)
)
SELECT site_id, day, field, CASE WHEN written % 1 = 0 THEN written::BIGINT END AS published, sampled,
       CASE WHEN published IS NULL THEN 'added' WHEN sampled IS NULL THEN 'cleared' ELSE 'changed' END AS change
FROM compared WHERE published IS DISTINCT FROM sampled

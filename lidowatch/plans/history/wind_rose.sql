-- uses: compass_label
SELECT site_id, wind_dir_label, count(*) AS days, count(*) / sum(count(*)) OVER (PARTITION BY site_id) AS share,
       avg(wind_max_kmh) AS mean_wind_kmh, max(wind_max_kmh) AS top_wind_kmh
FROM site_history JOIN compass_label USING (site_id, day)
GROUP BY site_id, wind_dir_label

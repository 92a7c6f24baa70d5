SELECT site_id, today.day, sum(coalesce(earlier.precip_mm, 0) * pow(0.85, today.day - earlier.day)) AS rain_index
FROM site_history AS today JOIN site_history AS earlier USING (site_id)
WHERE earlier.day <= today.day
GROUP BY ALL

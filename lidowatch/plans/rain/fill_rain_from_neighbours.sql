WITH placed AS (SELECT site_id, day, precip_mm, lat, lon FROM site_history JOIN sites USING (site_id)),
distances AS (
    SELECT gap.site_id, day, donor.site_id AS donor_id, donor.precip_mm AS amount,
           round(2 * 6371000 * asin(sqrt(
               pow(sin(radians(donor.lat - gap.lat) / 2), 2)
               + cos(radians(gap.lat)) * cos(radians(donor.lat)) * pow(sin(radians(donor.lon - gap.lon) / 2), 2)
           )))::INTEGER AS metres
    FROM placed AS gap JOIN placed AS donor USING (day)
    WHERE gap.precip_mm IS NULL AND donor.precip_mm IS NOT NULL
),
nearest AS (
    SELECT * FROM distances WHERE metres <= 10000
    QUALIFY row_number() OVER (PARTITION BY site_id, day ORDER BY metres, donor_id) <= 3
)
SELECT site_id, day, count(donor_id)::INTEGER AS neighbours, avg(amount) AS estimate_mm,
       first(donor_id ORDER BY metres, donor_id) AS nearest_site_id, min(metres) AS nearest_m
FROM site_history LEFT JOIN nearest USING (site_id, day)
WHERE precip_mm IS NULL
GROUP BY ALL

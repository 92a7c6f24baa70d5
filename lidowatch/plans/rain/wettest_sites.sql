-- uses: trailing_precipitation
SELECT day, row_number() OVER (PARTITION BY day ORDER BY precip_72h_mm DESC, site_id)::INTEGER AS place,
       site_id, name, precip_72h_mm
FROM trailing_precipitation LEFT JOIN sites USING (site_id)
WHERE precip_72h_mm > 0
QUALIFY place <= 10

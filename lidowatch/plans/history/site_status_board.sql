-- uses: trailing_precipitation
WITH sampled AS (
    SELECT * FROM water_samples WHERE day <= DATE '2026-10-31'
    QUALIFY day = max(day) OVER (PARTITION BY site_id)
),
stored AS (
    SELECT * FROM trailing_precipitation WHERE day <= DATE '2026-10-31'
    QUALIFY day = max(day) OVER (PARTITION BY site_id)
),
tomorrow AS (
    SELECT DISTINCT site_id, precipitation_sum FROM forecast_issues WHERE issued_at::DATE <= DATE '2026-10-31'
    QUALIFY issued_at = max(issued_at) OVER (PARTITION BY site_id) AND day = DATE '2026-11-01'
)
SELECT site_id, name, sampled.day AS sampled_on, (DATE '2026-10-31' - sampled.day)::INTEGER AS sample_age_days,
       focus_temp_c, focus_ecoli, cyano_observed, stored.day AS stored_through, precip_72h_mm,
       precipitation_sum AS tomorrow_precip_mm
FROM sites LEFT JOIN sampled USING (site_id) LEFT JOIN stored USING (site_id) LEFT JOIN tomorrow USING (site_id)

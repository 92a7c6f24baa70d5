-- uses: filter_forecast_horizon
WITH coming AS (
    SELECT site_id, day, issued_at::DATE AS issued_on, precipitation_sum AS precip_mm FROM filter_forecast_horizon
),
days AS (
    SELECT * FROM coming
    UNION ALL
    SELECT site_id, day, NULL, precip_mm FROM site_history
    WHERE day < (SELECT max(issued_on) FROM coming WHERE coming.site_id = site_history.site_id)
)
SELECT site_id, day, issued_on, precip_mm,
       round_even(tenths::DOUBLE, 0) / 10 AS precip_24h_mm,
       round_even(sum(tenths) OVER (by_day ROWS 1 PRECEDING)::DOUBLE, 0) / 10 AS precip_48h_mm,
       round_even(sum(tenths) OVER (by_day ROWS 2 PRECEDING)::DOUBLE, 0) / 10 AS precip_72h_mm
FROM (SELECT *, precip_mm::DECIMAL(24, 9) * 10 AS tenths FROM days)
WINDOW by_day AS (PARTITION BY site_id ORDER BY day)
QUALIFY issued_on IS NOT NULL

SELECT site_id, day, precip_mm,
       round_even(tenths::DOUBLE, 0) / 10 AS precip_24h_mm,
       round_even(sum(tenths) OVER (by_day ROWS 1 PRECEDING)::DOUBLE, 0) / 10 AS precip_48h_mm,
       round_even(sum(tenths) OVER (by_day ROWS 2 PRECEDING)::DOUBLE, 0) / 10 AS precip_72h_mm
FROM (SELECT *, precip_mm::DECIMAL(24, 9) * 10 AS tenths FROM site_history)
WINDOW by_day AS (PARTITION BY site_id ORDER BY day)

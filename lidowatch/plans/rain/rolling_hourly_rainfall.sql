-- uses: current_hours
SELECT site_id, ts_local, precipitation,
       round_even((sum(amount) OVER one_day * 10)::DOUBLE, 0) / 10 AS rain_24h_mm,
       round_even((sum(amount) OVER two_days * 10)::DOUBLE, 0) / 10 AS rain_48h_mm,
       round_even((sum(amount) OVER three_days * 10)::DOUBLE, 0) / 10 AS rain_72h_mm,
       count(amount) OVER three_days::INTEGER AS hours_72h
FROM current_hours
WINDOW one_day AS (PARTITION BY site_id ORDER BY ts_local RANGE INTERVAL '23:59:59.999999' PRECEDING),
       two_days AS (PARTITION BY site_id ORDER BY ts_local RANGE INTERVAL '47:59:59.999999' PRECEDING),
       three_days AS (PARTITION BY site_id ORDER BY ts_local RANGE INTERVAL '71:59:59.999999' PRECEDING)

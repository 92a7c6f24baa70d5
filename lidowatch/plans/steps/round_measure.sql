SELECT site_id, day,
       round_even((discharge_mean::DECIMAL(24, 9) * 10)::DOUBLE, 0) / 10 AS discharge_mean,
       round_even((level_mean::DECIMAL(24, 9) * 100)::DOUBLE, 0) / 100 AS level_mean
FROM site_history

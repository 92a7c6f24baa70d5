SELECT site_id, day, wind_dir_deg,
       coalesce(['N', 'NO', 'O', 'ZO', 'Z', 'ZW', 'W', 'NW'][
           (round_even(wind_dir_deg / 45, 0)::BIGINT % 8 + 8) % 8 + 1], '') AS wind_dir_label
FROM site_history

SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY day DESC)::INTEGER AS pos,
       day, focus_temp_c, focus_ecoli, focus_enterococci, notes
FROM water_samples QUALIFY pos <= 10

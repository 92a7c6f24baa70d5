SELECT site_id, day, row_number() OVER (PARTITION BY site_id ORDER BY day)::INTEGER AS pos,
       * EXCLUDE (site_id, day) REPLACE (nullif(notes, '') AS notes)
FROM water_samples

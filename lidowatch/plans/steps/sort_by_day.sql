SELECT site_id, day, row_number() OVER (PARTITION BY site_id ORDER BY day)::INTEGER AS pos FROM site_history

SELECT site_id, max(day) AS last_day FROM site_history GROUP BY site_id

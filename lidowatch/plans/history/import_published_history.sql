-- uses: scan_published_history
SELECT * EXCLUDE (pos) FROM scan_published_history QUALIFY pos = min(pos) OVER (PARTITION BY site_id, day)

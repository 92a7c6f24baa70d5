-- uses: scan_samples_positional
SELECT site_id, pos, day, coalesce(nullif(COLUMNS('^focus_'), ''), '—'), notes FROM scan_samples_positional

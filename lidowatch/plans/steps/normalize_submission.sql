SELECT DISTINCT seq, site_id, regexp_replace(
    coalesce(COLUMNS(* EXCLUDE (seq, site_id, submitted_at)), ''), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
FROM submissions

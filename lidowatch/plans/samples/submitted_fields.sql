-- One row per submission and field, with its trimmed text and the number that it is, if any.
-- uses: normalize_submission
SELECT *, CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND abs(TRY_CAST(text AS DOUBLE)) < 1e12 THEN text::DOUBLE END AS number
FROM (UNPIVOT normalize_submission ON COLUMNS(* EXCLUDE (seq, site_id)) INTO NAME field VALUE text)

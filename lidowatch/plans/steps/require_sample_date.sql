-- uses: normalize_submission
WITH dated AS (
    SELECT seq, site_id, day AS text,
           CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN TRY_CAST(day AS DATE) END AS day
    FROM normalize_submission
)
SELECT seq, site_id, day, CASE WHEN text = '' THEN 'missing' WHEN day IS NULL THEN 'bad_date' END AS reason
FROM dated

-- The last dated submission of each site and day, as trimmed text.
-- uses: normalize_submission, require_sample_date
SELECT * FROM normalize_submission
WHERE seq IN (SELECT max(seq) FROM require_sample_date WHERE day IS NOT NULL GROUP BY site_id, day)

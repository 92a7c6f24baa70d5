-- uses: winning_submissions, scan_samples_positional
WITH merged AS (
    SELECT * FROM scan_samples_positional
    SEMI JOIN winning_submissions AS changing USING (site_id)
    ANTI JOIN winning_submissions AS replacing USING (site_id, day)
    UNION ALL BY NAME
    SELECT * EXCLUDE (seq) FROM winning_submissions
)
SELECT * REPLACE (row_number() OVER (PARTITION BY site_id ORDER BY day, pos)::INTEGER AS pos) FROM merged

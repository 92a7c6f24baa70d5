-- uses: winning_submissions, submitted_fields
WITH numbers AS (
    SELECT seq, map(list(field), list(number)) AS number,
           map(list(field), list(CASE WHEN number % 1 = 0 THEN number::BIGINT END)) AS whole
    FROM submitted_fields GROUP BY seq
),
winners AS (
    SELECT site_id, day::DATE AS day, number.focus_temp_c, whole.focus_ecoli, whole.focus_enterococci,
           TRY_CAST(whole.cyano_observed AS INTEGER) AS cyano_observed, number.microcystins_ug_l,
           number.ref1_temp_c, whole.ref1_ecoli, whole.ref1_enterococci,
           number.ref2_temp_c, whole.ref2_ecoli, whole.ref2_enterococci,
           number.ref3_temp_c, whole.ref3_ecoli, whole.ref3_enterococci, nullif(notes, '') AS notes, seq
    FROM winning_submissions JOIN numbers USING (seq)
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM water_samples ANTI JOIN winners USING (site_id, day)

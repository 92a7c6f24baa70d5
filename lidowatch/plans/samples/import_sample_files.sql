-- uses: sample_file_rows, rejected_sample_files, sample_field_names
WITH texts AS (
    SELECT site_id, pos, unnest(fields) AS field,
           unnest([nullif(cells[list_position(header, name)], '') FOR name IN fields]) AS text
    FROM (SELECT *, (SELECT list(field) FROM sample_field_names) AS fields FROM sample_file_rows)
    WHERE pos > 0 AND list_contains(header, 'day') AND site_id NOT IN (FROM rejected_sample_files)
),
numbers AS (
    SELECT *, CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND abs(TRY_CAST(text AS DOUBLE)) < 1e12 THEN text::DOUBLE END AS number
    FROM texts
),
rows AS (
    SELECT site_id, pos, map(list(field), list(text)) AS text, map(list(field), list(number)) AS number,
           map(list(field), list(CASE WHEN number % 1 = 0 THEN number::BIGINT END)) AS whole
    FROM numbers GROUP BY site_id, pos
)
SELECT site_id, pos, text.day::DATE AS day, number.focus_temp_c, whole.focus_ecoli, whole.focus_enterococci,
       TRY_CAST(whole.cyano_observed AS INTEGER) AS cyano_observed, number.microcystins_ug_l,
       number.ref1_temp_c, whole.ref1_ecoli, whole.ref1_enterococci,
       number.ref2_temp_c, whole.ref2_ecoli, whole.ref2_enterococci,
       number.ref3_temp_c, whole.ref3_ecoli, whole.ref3_enterococci, text.notes
FROM rows

-- uses: submitted_fields, require_sample_date
WITH judged AS (
    SELECT seq, field, site_id, text AS entered, CASE
        WHEN field = 'day' THEN reason
        WHEN field = 'notes' OR text = '' THEN NULL
        WHEN number IS NULL THEN 'not_number'
        WHEN field = 'cyano_observed' THEN CASE WHEN text::DECIMAL(38, 24) NOT IN (0, 1) THEN 'bad_flag' END
        WHEN text::DECIMAL(38, 24) % (
            CASE WHEN field LIKE '%temp_c' THEN 0.1 WHEN field = 'microcystins_ug_l' THEN 0.01 ELSE 1.0 END
        ) <> 0 THEN 'off_step' END AS problem
    FROM submitted_fields JOIN require_sample_date USING (seq, site_id)
)
SELECT * FROM judged WHERE problem IS NOT NULL

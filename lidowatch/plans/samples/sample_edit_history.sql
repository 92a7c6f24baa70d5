-- uses: submitted_fields, require_sample_date, sample_field_names
WITH compared AS (
    SELECT *, text <> lag(text, 1, '') OVER versions AS changed,
           row_number() OVER versions::INTEGER AS version, lead(seq) OVER versions AS replaced_by
    FROM submitted_fields JOIN require_sample_date USING (seq, site_id) JOIN sample_field_names USING (field)
    WHERE day IS NOT NULL AND field <> 'day'
    WINDOW versions AS (PARTITION BY site_id, day, field ORDER BY seq)
)
SELECT seq, site_id, day, version, replaced_by,
       coalesce(string_agg(field, ',' ORDER BY place) FILTER (changed), '') AS changed_fields,
       count(*) FILTER (changed AND text = '')::INTEGER AS erased_fields
FROM compared GROUP BY ALL

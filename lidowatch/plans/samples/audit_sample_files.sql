-- uses: sample_file_rows, sample_field_names
WITH dated AS (
    SELECT *, CASE WHEN pos > 0 AND regexp_full_match(cells[1], '\d{4}-\d\d-\d\d')
                   THEN TRY_CAST(cells[1] AS DATE) END AS day
    FROM sample_file_rows
),
rows AS (
    SELECT *, day < max(day) OVER (PARTITION BY site_id ORDER BY pos) AS goes_back FROM dated
)
SELECT site_id,
       CASE WHEN header IS NULL THEN 'empty'
            WHEN header = (SELECT list(field ORDER BY place) FROM sample_field_names) THEN 'standard'
            WHEN NOT list_contains(header, 'day') THEN 'no_day'
            ELSE 'other' END AS layout,
       count(*) FILTER (pos > 0)::INTEGER AS data_rows,
       count(*) FILTER (len(cells) < len(header))::INTEGER AS short_rows,
       count(*) FILTER (len(cells) > len(header))::INTEGER AS long_rows,
       count(*) FILTER (pos > 0 AND day IS NULL)::INTEGER AS bad_days,
       (count(day) - count(DISTINCT day))::INTEGER AS repeated_days,
       count(*) FILTER (goes_back) = 0 AS in_order
FROM sample_files LEFT JOIN rows USING (site_id)
GROUP BY site_id, header

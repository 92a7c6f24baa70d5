-- The sites whose file has a day that is neither empty nor a date.
-- uses: sample_file_rows
SELECT DISTINCT site_id
FROM (SELECT site_id, cells[list_position(header, 'day')] AS text FROM sample_file_rows WHERE pos > 0)
WHERE text <> '' AND (NOT regexp_full_match(text, '\d{4}-\d\d-\d\d') OR TRY_CAST(text AS DATE) IS NULL)

-- The records of every sample file as lists of cells; the header has pos 0.
WITH tokenized AS (
    SELECT site_id, regexp_extract_all(
        regexp_replace(content, '^\x{FEFF}', '') || chr(10), '("([^"]|"")*")?[^,\n]*[,\n]') AS tokens
    FROM sample_files
),
tokens AS (SELECT site_id, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token FROM tokenized),
cells AS (
    SELECT site_id, place, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
           regexp_extract(raw, '(?s)^"((?:[^"]|"")*)"(.*)', ['inside', 'rest']) AS quoted,
           if(raw LIKE '"%', replace(quoted['inside'], '""', '"') || quoted['rest'], raw) AS cell,
           count(*) FILTER (token[-1] = chr(10)) OVER (
               PARTITION BY site_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens
),
lines AS (
    SELECT site_id, line, list(cell ORDER BY place) AS cells FROM cells GROUP BY ALL
    HAVING count(*) > 1 OR regexp_matches(min(raw), '[^\s\v\x{85}\pZ]')
)
SELECT site_id, row_number() OVER file::INTEGER - 1 AS pos, cells, first(cells) OVER file AS header
FROM lines WINDOW file AS (PARTITION BY site_id ORDER BY line)

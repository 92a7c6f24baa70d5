-- uses: sample_file_rows
WITH lists AS (
    SELECT payload_id, unnest(['daily', 'hourly', 'gauge']) AS origin,
           unnest([answer ->> '$.daily.time[*]', answer ->> '$.hourly.time[*]',
                   [json_extract_string(pair, '$[0]') FOR pair IN json_extract(answer, '$[0].data[*]')]]) AS texts
    FROM (SELECT payload_id, TRY_CAST(body AS JSON) AS answer FROM payloads)
),
texts AS (
    SELECT 'sample_file' AS origin, site_id AS origin_id, pos, cells[1] AS text FROM sample_file_rows WHERE pos > 0
    UNION ALL
    SELECT origin, payload_id, generate_subscripts(texts, 1)::INTEGER, unnest(texts) FROM lists
),
timed AS (
    SELECT *, CASE WHEN regexp_full_match(
                       text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?')
                   THEN TRY_CAST(regexp_replace(text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END AS ts_local
    FROM texts
)
SELECT origin, origin_id, pos, text,
       if(regexp_full_match(text, '\d{4}-\d\d-\d\d'), TRY_CAST(text AS DATE), ts_local::DATE) AS day, ts_local,
       CASE WHEN ts_local IS NULL THEN NULL
            WHEN text LIKE '%Z' THEN 0
            WHEN regexp_matches(text, '[+-]\d\d:\d\d$')
            THEN (text[-6] || '1')::INTEGER * (text[-5:-4]::INTEGER * 60 + text[-2:]::INTEGER)
       END AS utc_offset_min
FROM timed

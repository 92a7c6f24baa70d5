-- uses: judged_payloads
WITH pairs AS (
    SELECT payload_id, site_id, prefix, series_id,
           generate_subscripts(answer -> '$[0].data[*]', 1)::INTEGER AS pos,
           unnest(answer -> '$[0].data[*]') AS cells
    FROM judged_payloads WHERE kind = 'gauge' AND status = 'sound'
),
texts AS (SELECT *, cells ->> 0 AS time, cells ->> 1 AS text FROM pairs)
SELECT payload_id, pos, site_id, prefix, series_id,
       regexp_replace(time, '(Z|[+-]\d\d:\d\d)$', '')::TIMESTAMP AS ts_local,
       CASE WHEN time LIKE '%Z' THEN 0
            WHEN regexp_matches(time, '[+-]\d\d:\d\d$')
            THEN (time[-6] || '1')::INTEGER * (time[-5:-4]::INTEGER * 60 + time[-2:]::INTEGER)
       END AS utc_offset_min,
       CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND abs(TRY_CAST(text AS DOUBLE)) < 1e12 THEN text::DOUBLE END AS value
FROM texts

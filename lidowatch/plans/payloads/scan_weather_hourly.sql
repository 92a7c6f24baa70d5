-- uses: judged_payloads
WITH hours AS (
    SELECT payload_id, site_id, issued_on,
           generate_subscripts(answer -> '$.hourly.time[*]', 1)::INTEGER AS pos,
           unnest(answer ->> '$.hourly.time[*]') AS time,
           unnest((answer -> '$.hourly.precipitation')::DOUBLE[]) AS precipitation
    FROM judged_payloads WHERE kind = 'weather' AND status = 'sound'
)
SELECT payload_id, pos, site_id, issued_on,
       regexp_replace(time, '(Z|[+-]\d\d:\d\d)$', '')::TIMESTAMP AS ts_local,
       left(time, 10)::DATE AS day, precipitation
FROM hours

-- One row per listed day of each sound weather or forecast payload, with that day's values by field.
-- uses: judged_payloads
WITH days AS (
    SELECT payload_id, site_id, issued_on, kind, answer -> '$.daily' AS daily,
           generate_subscripts(answer -> '$.daily.time[*]', 1)::INTEGER AS pos,
           unnest(answer ->> '$.daily.time[*]')::DATE AS day
    FROM judged_payloads WHERE kind IN ('weather', 'forecast') AND status = 'sound'
)
SELECT payload_id, pos, site_id, issued_on, kind, day, map(json_keys(daily), [
    TRY_CAST(json_extract_string(daily, '/' || field || '/' || (pos - 1)) AS DOUBLE)
    FOR field IN json_keys(daily)]) AS entry
FROM days

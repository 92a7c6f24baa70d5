-- uses: judged_payloads
WITH catalogs AS (
    SELECT *, (answer ->> '$[*][0]')[2:] AS ids FROM judged_payloads WHERE kind = 'catalog' AND status = 'sound'
)
SELECT payload_id, generate_subscripts(ids, 1)::INTEGER AS pos, site_id, prefix, unnest(ids) AS series_id
FROM catalogs

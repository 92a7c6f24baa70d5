-- Every payload with its body as JSON and its status.
WITH parsed AS (
    SELECT *, CASE WHEN error IS NULL THEN TRY_CAST(body AS JSON) END AS answer FROM payloads
),
required_lists AS (
    SELECT 'weather' AS kind, 'daily' AS block, unnest([
        'time', 'precipitation_sum', 'precipitation_hours', 'rain_sum', 'snowfall_sum', 'showers_sum',
        'temperature_2m_max', 'temperature_2m_min', 'temperature_2m_mean', 'windspeed_10m_max',
        'winddirection_10m_dominant', 'uv_index_max', 'sunshine_duration', 'cloudcover_mean']) AS field
    UNION ALL
    SELECT 'weather', 'hourly', unnest(['time', 'precipitation'])
    UNION ALL
    SELECT 'forecast', 'daily', unnest([
        'time', 'precipitation_sum', 'precipitation_probability_max', 'temperature_2m_max',
        'temperature_2m_min', 'temperature_2m_mean', 'windspeed_10m_max', 'winddirection_10m_dominant',
        'uv_index_max', 'sunshine_duration', 'cloudcover_mean', 'weathercode'])
),
lists AS (
    SELECT payload_id, block, field,
           json_extract(answer, '$.' || block || '.' || field) AS items,
           json_array_length(answer, '$.' || block || '.time') AS times
    FROM parsed JOIN required_lists USING (kind)
),
items AS (SELECT payload_id, block, field, unnest(json_extract(items, '$[*]')) AS item FROM lists),
catalog_rows AS (
    SELECT payload_id, unnest(json_extract(answer, '$[*]')) AS cells FROM parsed WHERE kind = 'catalog'
),
pairs AS (
    SELECT payload_id, unnest(json_extract(answer, '$[0].data[*]')) AS cells FROM parsed WHERE kind = 'gauge'
),
bad_shape AS (
    SELECT payload_id FROM parsed
    WHERE kind NOT IN ('weather', 'forecast', 'catalog', 'gauge')
       OR kind IN ('catalog', 'gauge') AND json_type(answer) <> 'ARRAY'
       OR kind = 'gauge' AND json_type(answer, '$[0]') <> 'OBJECT'
       OR kind = 'gauge' AND json_type(answer, '$[0].data') NOT IN ('ARRAY', 'NULL')
    UNION
    SELECT payload_id FROM lists WHERE json_type(items) IS DISTINCT FROM 'ARRAY'
    UNION
    SELECT payload_id FROM items
    WHERE field <> 'time' AND json_type(item) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
       OR field = 'weathercode' AND TRY_CAST(item AS DOUBLE) % 1 <> 0
    UNION
    SELECT payload_id FROM catalog_rows
    WHERE coalesce(json_array_length(cells), 0) = 0
       OR NOT list_has_all(['VARCHAR', 'BIGINT', 'UBIGINT'], json_type(cells, '$[*]'))
    UNION
    SELECT payload_id FROM pairs
    WHERE json_array_length(cells) IS DISTINCT FROM 2
       OR json_type(cells, '$[1]') IN ('BOOLEAN', 'ARRAY', 'OBJECT')
),
times AS (
    SELECT payload_id, (item ->> '$') || if(block = 'daily', 'T00:00', '') AS time FROM items WHERE field = 'time'
    UNION ALL
    SELECT payload_id, cells ->> 0 FROM pairs
),
bad_time AS (
    SELECT payload_id FROM times
    WHERE TRY_CAST(left(time, 16) AS TIMESTAMP) IS NULL
       OR NOT regexp_full_match(
           time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?')
)
SELECT *, CASE
    WHEN error IS NOT NULL OR body IS NULL THEN 'failed'
    WHEN NOT json_valid(body) THEN 'not_json'
    WHEN payload_id IN (FROM bad_shape) THEN 'bad_shape'
    WHEN payload_id IN (SELECT payload_id FROM lists WHERE json_array_length(items) <> times)
        THEN 'unequal_lengths'
    WHEN payload_id IN (FROM bad_time) THEN 'bad_time'
    ELSE 'sound' END AS status
FROM parsed

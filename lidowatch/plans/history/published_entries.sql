-- Every daily entry of the accepted documents, with its numbers by key.
-- uses: judged_documents
WITH listed AS (
    SELECT site_id, generate_subscripts(entries, 1) AS pos, unnest(entries) AS written
    FROM judged_documents WHERE accepted
)
SELECT site_id, pos::INTEGER AS pos, (written ->> '$.day')::DATE AS day, map(json_keys(written), [
    CASE WHEN json_type(item) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(TRY_CAST(item AS DOUBLE))
         THEN item::DOUBLE END
    FOR item IN json_extract(written, '$.*')]) AS entry
FROM listed

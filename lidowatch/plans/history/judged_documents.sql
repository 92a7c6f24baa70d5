-- Every document with its daily entries and whether it is accepted.
WITH parsed AS (SELECT site_id, TRY_CAST(body AS JSON) AS document FROM site_documents)
SELECT site_id, document -> '$.daily[*]' AS entries,
       coalesce(
           json_type(document) = 'OBJECT'
           AND coalesce(json_type(document, '$.daily'), 'NULL') IN ('ARRAY', 'NULL')
           AND len([entry FOR entry IN entries IF
               NOT regexp_full_match(json_extract_string(entry, '$.day'), '\d{4}-\d\d-\d\d')
               OR TRY_CAST(json_extract_string(entry, '$.day') AS DATE) IS NULL]) = 0,
           false) AS accepted
FROM parsed

WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
words AS (
    SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS lang_count FROM words GROUP BY ALL HAVING count(DISTINCT doc_id) >= 3),
counted AS (SELECT lang, source, term, count(*) AS count FROM words GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM docs),
cells AS (
    SELECT lang, source, term, lang_count, coalesce(count, 0) AS count
    FROM sources JOIN kept USING (lang) LEFT JOIN counted USING (lang, source, term)),
shares AS (
    SELECT *, (1 + 1000000000::HUGEINT * (count + 1) // sum(count + 1) OVER own)::BIGINT AS p,
           (1 + 1000000000::HUGEINT * (lang_count + 1) // sum(lang_count + 1) OVER own)::BIGINT AS q
    FROM cells WINDOW own AS (PARTITION BY lang, source)),
sums AS (
    SELECT lang, one.source, other.source AS item, sum((one.p - other.p) * (one.p - other.p) // other.p) AS value
    FROM shares one JOIN shares other USING (lang, term) GROUP BY ALL),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang) LEFT JOIN sums USING (lang, source, item)
    WHERE item <> source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE count > 0 AND p > q)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200

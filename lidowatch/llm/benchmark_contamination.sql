WITH texts AS (SELECT doc_id, NULL AS item_id, text FROM documents
               UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark),
worded AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
items AS (SELECT item_id, words, least(len(words), 13) AS n FROM worded WHERE item_id IS NOT NULL AND len(words) > 0),
windows AS (
    SELECT item_id, unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM items),
passages AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS start,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM worded, (SELECT DISTINCT n FROM items) WHERE doc_id IS NOT NULL),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + n)) AS word FROM passages JOIN windows USING (phrase)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item_id)) AS ids FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       coalesce(20 * hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL

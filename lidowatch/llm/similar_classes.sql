-- uses: document_shingles, near_duplicates
WITH classes AS (SELECT class_id AS doc_id, n_shingles, count(*) AS members FROM near_duplicates GROUP BY ALL),
postings AS (FROM classes JOIN document_shingles USING (doc_id))
SELECT one.doc_id AS high, other.doc_id AS low, count(*) AS intersection,
       any_value(one.n_shingles + other.n_shingles) - count(*) AS "union",
       one.members AS high_documents, other.members AS low_documents
FROM postings one JOIN postings other USING (shingle)
WHERE one.doc_id > other.doc_id GROUP BY ALL HAVING 100 * intersection >= 80 * "union"

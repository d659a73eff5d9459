WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all(folded, '[^\x20\x09-\x0D]+') AS words FROM folded_documents),
places AS (
    SELECT doc_id, words, unnest(range(1, greatest(len(words) - 1, 2))) AS place FROM words WHERE len(words) > 0
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', words[place], words[place + 1], words[place + 2]) AS shingle FROM places
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)
),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL

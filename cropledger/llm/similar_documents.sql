WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed_words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER reading, lead(word, 2) OVER reading) AS shingle
    FROM placed_words
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR place + 2 <= n_words
), set_sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), linked AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN set_sizes a ON a.doc_id = shared.doc_id JOIN set_sizes b ON b.doc_id = other_id
    WHERE 100 * n_shared >= 90 * (a.n_shingles + b.n_shingles - n_shared)
), reached(doc_id, reached_id) AS (
    SELECT doc_id, doc_id FROM set_sizes
    UNION
    SELECT reached.doc_id, other_id FROM reached JOIN linked ON linked.doc_id = reached_id
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id FROM set_sizes JOIN reached USING (doc_id) GROUP BY ALL

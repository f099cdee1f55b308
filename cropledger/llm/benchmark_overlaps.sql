WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), item_windows AS (
    SELECT item_id, words[place:place + 12] AS ngram
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 12, 1) + 1)) AS place FROM worded WHERE doc_id IS NULL)
    WHERE len(words) > 0
), placed_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded WHERE doc_id IS NOT NULL
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM placed_words
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(ngram))) AS hit
    FROM ahead JOIN item_windows ON word = ngram[1]
    WHERE words[:len(ngram)] = ngram
), hit_counts AS (
    SELECT
        doc_id,
        count(DISTINCT hit) AS hits,
        count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_list
    FROM hit_words
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hits, 0) AS n_hit,
    coalesce(items, 0) AS n_items,
    sha256(coalesce(item_list, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hit_counts USING (doc_id)
WHERE doc_id IS NOT NULL

-- Each language's 2,000 best phrases of two or three words, from a plain count of all phrases.
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
), counted AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
        FROM pieces, range(1, 4) AS sizes(size)
    )
    GROUP BY lang, words
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), candidates AS (
    SELECT lang, words, f AS a FROM counted WHERE len(words) > 1 AND f >= 10
), inner_pairs AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a FROM candidates WHERE len(words) = 3
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM candidates AS own
    WHERE NOT EXISTS (FROM inner_pairs WHERE lang = own.lang AND words = own.words AND 100 * a >= 50 * own.a)
), weakest AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, tail.f AS r,
           (1000000::HUGEINT * a * a // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts
    JOIN counted AS head ON head.lang = cuts.lang AND head.words = cuts.words[1:k]
    JOIN counted AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang)
QUALIFY rank <= 2000

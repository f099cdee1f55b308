WITH worded AS (
    SELECT
        doc_id,
        source AS host,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]'))
            AS lines,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
), placed_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS ngram
    FROM placed_words
), judged_windows AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id, ngram) > 1 AS is_repeated FROM ahead
), judged_words AS (
    SELECT doc_id, bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS is_covered
    FROM judged_windows
), measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        n_symbols,
        len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        base_failed OR 10 * n_symbols > n_words OR 100 * n_dup_lines > 30 * len(lines) AS failed,
        host
    FROM worded
    LEFT JOIN (SELECT doc_id, count(*) AS covered FROM judged_words WHERE is_covered GROUP BY doc_id) USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS n, count(*) FILTER (failed) AS failures FROM measured WHERE host IS NOT NULL GROUP BY host
), beta_prior AS (
    SELECT
        coalesce(avg(failures / n), 0) AS mean,
        avg(failures / n * (failures - 1) / (n - 1)) - mean * mean AS spread,
        IF(spread > 0, least(greatest(mean * (1 - mean) / spread - 1, 2), 1000), 1000) AS strength
    FROM hosts
    WHERE n > 1
), shrunk AS (
    SELECT host, (failures + mean * strength) / (n + strength) AS host_failure_rate FROM hosts, beta_prior
)
SELECT
    measured.* EXCLUDE (failed, host),
    NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept,
    host,
    host_failure_rate
FROM measured LEFT JOIN shrunk USING (host)

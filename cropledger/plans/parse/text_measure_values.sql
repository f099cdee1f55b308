-- The values on each measure's line, or why they are rejected.
WITH split AS (
    SELECT lines.*, regexp_extract_all(
               list_reduce([line_text] || strip_words, lambda rest, word: replace(rest, word, '')),
               '[^\s\v\x85\pZ]+') AS tokens
    FROM measure_lines AS lines JOIN label_rules USING (rule_id)
), judged AS (
    SELECT *,
           CASE WHEN line_text IS NULL THEN 'label_missing'
                WHEN len(tokens) NOT IN (3, 4) THEN 'bad_count'
                WHEN list_bool_and(list_transform(tokens, lambda token:
                     regexp_full_match(token, 'na|nan|[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?'))) THEN 'ok'
                ELSE 'bad_number'
           END AS status
    FROM split
), read AS (
    SELECT *, CASE WHEN status = 'ok' THEN
               list_transform(tokens, lambda token: try_cast(nullif(token, 'nan') AS DOUBLE))
           END AS numbers
    FROM judged
)
SELECT series_id, crop, report_month, measure_name, status,
       numbers[1] AS year_minus_2, numbers[2] AS year_minus_1,
       CASE WHEN len(numbers) = 4 THEN numbers[3] END AS current_year_last_month,
       numbers[-1] AS current_year_current_month
FROM read

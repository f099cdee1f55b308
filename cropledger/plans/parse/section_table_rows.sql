-- The lines that end in exactly three or four values after at least one other token.
WITH split AS (
    SELECT *, regexp_extract_all(line_text, '[^\s\v\x85\pZ]+') AS tokens FROM current_lines
), measured AS (
    SELECT *, list_position(list_transform(list_reverse(tokens), lambda token:
                  regexp_full_match(token, 'na|nan|[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?')), false) - 1 AS run,
           list_transform(tokens, lambda token: try_cast(nullif(token, 'nan') AS DOUBLE)) AS numbers
    FROM split
)
SELECT series_id, crop, report_month, line_no, array_to_string(tokens[:-run - 1], ' ') AS row_label,
       numbers[-run] AS year_minus_2, numbers[1 - run] AS year_minus_1,
       CASE WHEN run = 4 THEN numbers[-2] END AS current_year_last_month, numbers[-1] AS current_year_current_month
FROM measured
WHERE run IN (3, 4)

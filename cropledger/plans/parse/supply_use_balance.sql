-- The first row of each item in each month's preferred file, by vintage.
WITH file_lines AS (
    SELECT series_id, crop, report_month, 'txt' AS origin, line_no, line_text FROM current_lines
    UNION ALL
    SELECT series_id, crop, report_month, 'xls', row_rank,
           translate(lower(string_agg(cell_text, ' ' ORDER BY col_rank)), '*:', '')
    FROM compact_sheets
    GROUP BY series_id, crop, report_month, row_rank
), measured AS (
    SELECT *, regexp_extract_all(line_text, '[^\s\v\x85\pZ]+') AS tokens,
           list_position(list_transform(list_reverse(tokens), lambda token:
               regexp_full_match(token, 'na|nan|[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?')), false) - 1 AS run,
           list_transform(tokens, lambda token: try_cast(token AS DOUBLE)) AS numbers
    FROM file_lines
), item_labels(item, labels) AS (
    VALUES ('opening_stocks', ['carry-in', 'opening stocks']), ('production', ['output']),
           ('imports', ['inbound trade', 'imports']), ('total_supply', ['available, all']),
           ('domestic_use', ['home use']), ('exports', ['outbound trade', 'exports']), ('total_use', ['used, all']),
           ('closing_stocks', ['carry-out', 'closing stocks']), ('price', ['mean price 2/', 'mean farm price 2/'])
), first_rows AS (
    SELECT * FROM measured JOIN item_labels ON list_contains(labels, array_to_string(tokens[:-run - 1], ' '))
    WHERE run IN (3, 4)
    QUALIFY origin = min(origin) OVER (PARTITION BY series_id, crop, report_month)
        AND line_no = min(line_no) OVER (PARTITION BY series_id, crop, report_month, origin, item)
), amounts AS (
    SELECT series_id, crop, report_month, vintage, origin, item, if(isfinite(number), number, NULL) AS amount
    FROM (
        SELECT *, unnest(['year_minus_2', 'year_minus_1', 'current_year_last_month', 'current_year_current_month'])
                      AS vintage,
               unnest([numbers[-run], numbers[1 - run], if(run = 4, numbers[-2], NULL), numbers[-1]]) AS number
        FROM first_rows
    )
)
SELECT *, round(opening_stocks + production + imports - domestic_use - exports - closing_stocks, 6) AS imbalance,
       closing_stocks / nullif(total_use, 0) * 100 AS stocks_to_use
FROM amounts PIVOT (max(amount) FOR item IN (
    'opening_stocks', 'production', 'imports', 'total_supply', 'domestic_use', 'exports', 'total_use',
    'closing_stocks', 'price'))

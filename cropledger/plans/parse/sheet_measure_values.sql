-- The last four cells of each measure's grid row, or why they are rejected.
WITH widths AS (
    SELECT DISTINCT series_id, crop, report_month, width FROM compact_sheets
), labelled AS (
    SELECT series_id, crop, report_month, min(row_rank) AS row_rank,
           regexp_replace(lower(cell_text), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS label_text
    FROM compact_sheets WHERE col_rank = 1 GROUP BY ALL
), value_cells AS (
    SELECT series_id, crop, report_month, row_rank, col_rank - width + 4 AS slot,
           regexp_replace(lower(replace(cell_text, '*', '')), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS token,
           try_cast(nullif(token, 'nan') AS DOUBLE) AS number
    FROM compact_sheets WHERE col_rank > width - 4
), value_rows AS (
    SELECT series_id, crop, report_month, row_rank,
           bool_or(NOT regexp_full_match(token, '|na|nan|[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?')) AS is_bad,
           map(list(slot), list(number)) AS numbers
    FROM value_cells GROUP BY ALL
)
SELECT series_id, crop, report_month, measure_name,
       CASE WHEN width IS NULL THEN 'no_cells'
            WHEN coalesce(width <> sheet_width, width < 5) THEN 'bad_layout'
            WHEN row_rank IS NULL THEN 'label_missing'
            WHEN is_bad THEN 'bad_number'
            ELSE 'ok'
       END AS status,
       if(status = 'ok', numbers[1], NULL) AS year_minus_2,
       if(status = 'ok', numbers[2], NULL) AS year_minus_1,
       if(status = 'ok', numbers[3], NULL) AS current_year_last_month,
       if(status = 'ok', numbers[4], NULL) AS current_year_current_month
FROM rules_in_force
LEFT JOIN widths USING (series_id, crop, report_month)
LEFT JOIN labelled USING (series_id, crop, report_month, label_text)
LEFT JOIN value_rows USING (series_id, crop, report_month, row_rank)
WHERE kind = 'xls'

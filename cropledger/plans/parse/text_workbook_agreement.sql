-- Both parsers' values for each vintage of the measures that both accepted.
WITH long AS (
    SELECT * FROM all_measures
    UNPIVOT INCLUDE NULLS (
        number FOR vintage IN (year_minus_2, year_minus_1, current_year_last_month, current_year_current_month))
    WHERE status = 'ok'
)
SELECT series_id, crop, report_month, measure_name, vintage, texts.number AS text_value, sheets.number AS sheet_value,
       CASE WHEN text_value = sheet_value THEN 'equal'
            WHEN text_value <> sheet_value THEN 'different'
            WHEN text_value IS NOT NULL THEN 'text_only'
            WHEN sheet_value IS NOT NULL THEN 'sheet_only'
            ELSE 'both_missing'
       END AS verdict
FROM long AS texts JOIN long AS sheets USING (series_id, crop, report_month, measure_name, vintage)
WHERE texts.origin = 'txt' AND sheets.origin = 'xls'

-- Each load once, with non-finite values as null.
SELECT DISTINCT series_id, crop, report_month, row_id, origin, loaded_at,
       if(isfinite(COLUMNS('^(?:year_minus|current_year).*')), COLUMNS('^(?:year_minus|current_year).*'), NULL) AS "\0"
FROM monthly_rows

-- The measures of the current texts, with the save that they come from.
SELECT series_id, crop, report_month, measure_name, save_id, status, COLUMNS('^(?:year_minus|current_year)')
FROM text_measure_values JOIN current_texts USING (series_id, crop, report_month)

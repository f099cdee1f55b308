-- The last-month values that differ from the projection of exactly one month before.
SELECT series_id, crop, later.report_month, measure_name,
       earlier.current_year_current_month AS original_value, later.current_year_last_month AS repeated_value
FROM newest_measures AS later JOIN newest_measures AS earlier USING (series_id, crop, measure_name)
WHERE later.report_month = earlier.report_month + INTERVAL 1 MONTH AND month(later.report_month) <> 5
  AND original_value <> repeated_value

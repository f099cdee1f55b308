-- The panel's rows in the months without a bulletin.
SELECT series_id, crop, report_month, origin,
       list_count([*COLUMNS('^(?:year_minus|current_year)')])::INTEGER AS value_count
FROM calendar_panel
WHERE strftime(report_month, '%Y-%m') IN ('2013-10', '2019-01', '2025-10')

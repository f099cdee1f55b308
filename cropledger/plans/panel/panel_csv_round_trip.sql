-- The calendar panel with its month as text.
SELECT series_id, crop, report_month::VARCHAR AS time, COLUMNS('^(?:year_minus|current_year)') FROM calendar_panel

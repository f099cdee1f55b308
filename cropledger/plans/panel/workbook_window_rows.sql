-- The first 25 months between each pair's first and last workbook.
WITH periods AS (
    SELECT series_id, crop, min(report_month) AS first_month, max(report_month) AS last_month
    FROM calendar_panel WHERE origin = 'xls' GROUP BY ALL
)
SELECT series_id, crop, report_month,
       (row_number() OVER (PARTITION BY series_id, crop ORDER BY report_month))::INTEGER AS month_no,
       origin, COLUMNS('^(?:year_minus|current_year)')
FROM calendar_panel JOIN periods USING (series_id, crop)
WHERE report_month BETWEEN first_month AND last_month
QUALIFY month_no <= 25

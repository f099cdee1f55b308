-- The period and spread of each crop's row labels.
SELECT crop, row_label, min(report_month) AS first_month, max(report_month) AS last_month,
       count(DISTINCT (series_id, report_month)) AS files, count(DISTINCT series_id) AS series_count,
       count(DISTINCT report_month) AS month_count
FROM section_table_rows
GROUP BY ALL

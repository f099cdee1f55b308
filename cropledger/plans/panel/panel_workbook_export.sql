-- The name and size of each pair's workbook.
SELECT series_id, crop, printf('%s_%d_%d.xlsx', crop, year(min(report_month)), year(max(report_month))) AS file_name,
       count(*)::INTEGER AS data_rows,
       sum(list_count([*COLUMNS('^(?:year_minus|current_year)')]))::INTEGER AS number_cells
FROM calendar_panel
GROUP BY series_id, crop

-- The distinct workbook cells that contain a crop's title.
WITH titles AS MATERIALIZED (
    SELECT cell_text, crop
    FROM (SELECT DISTINCT cell_text FROM report_cells) CROSS JOIN marker_patterns
    WHERE regexp_matches(cell_text, '(?i)' || start_pattern)
)
SELECT DISTINCT file_id, crop, sheet_pos, row_no,
       if(col_no < 26, '', chr(64 + col_no // 26)) || chr(65 + col_no % 26) AS col_letters, sheet_name, cell_text
FROM report_cells JOIN titles USING (cell_text)

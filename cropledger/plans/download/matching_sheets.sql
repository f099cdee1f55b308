-- The worksheets with a crop's title, numbered within their file.
WITH titled AS (
    SELECT file_id, crop, sheet_pos, count(*) AS title_cells FROM title_cell_matches GROUP BY ALL
), filled AS (
    SELECT file_id, sheet_pos, count(DISTINCT (row_no, col_no)) AS filled_cells
    FROM report_cells WHERE cell_text <> '' GROUP BY ALL
)
SELECT file_id, crop, sheet_pos,
       (row_number() OVER (PARTITION BY file_id, crop ORDER BY sheet_pos))::INTEGER AS kept_order,
       title_cells, filled_cells
FROM titled JOIN filled USING (file_id, sheet_pos)

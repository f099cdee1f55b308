-- The filled cells of each current workbook's first sheet, without header and banner rows, renumbered.
WITH first_sheets AS (
    SELECT DISTINCT files.series_id, crop, report_month, save_id, sheet_title, row_no, col_no, cell_text
    FROM saved_file_index AS files JOIN saved_cells USING (save_id) JOIN crop_markers USING (crop)
    WHERE kind = 'xls'
    QUALIFY sheet_pos = min(sheet_pos) OVER (PARTITION BY save_id)
), without_banners AS (
    SELECT * FROM first_sheets
    WHERE row_no <> 1 AND cell_text <> ''
    QUALIFY NOT bool_or(contains(cell_text, 'BULLETIN') OR contains(cell_text, sheet_title))
        OVER (PARTITION BY save_id, row_no)
)
SELECT series_id, crop, report_month,
       (dense_rank() OVER (PARTITION BY save_id ORDER BY row_no))::INTEGER AS row_rank,
       (dense_rank() OVER (PARTITION BY save_id ORDER BY col_no))::INTEGER AS col_rank,
       cell_text, (count(DISTINCT col_no) OVER (PARTITION BY save_id))::INTEGER AS width
FROM without_banners

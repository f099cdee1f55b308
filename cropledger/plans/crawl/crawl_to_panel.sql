-- The parse job's panel, with the download job's saves in place of the saved files.
WITH saves AS MATERIALIZED (
    SELECT row_number() OVER () AS save_id, * FROM harvest_reports WHERE saved_path IS NOT NULL
), saved_files AS (
    SELECT save_id, series_id, saved_path AS file_path, 0 AS saved_at, section AS body
    FROM saves LEFT JOIN crop_sections USING (file_id, crop)
), saved_cells AS (
    SELECT save_id, report_cells.*
    FROM saves JOIN matching_sheets USING (file_id, crop) JOIN report_cells USING (file_id, sheet_pos)
), manual_rows AS (
    FROM manual_rows SEMI JOIN harvest_tasks USING (series_id, crop)
)
SELECT * EXCLUDE (candidates) FROM {{build_monthly_panel}}

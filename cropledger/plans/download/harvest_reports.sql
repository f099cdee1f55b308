-- Each task followed through page, link and download to its save, or to where it fails.
WITH downloads AS (
    SELECT series_id, url AS link_url, arg_max(file_id, (fetched_at, file_id)) AS file_id
    FROM report_files WHERE http_status = 200 GROUP BY ALL
), chosen AS (
    SELECT series_id, crop, report_month, kind, link_url, true AS has_page
    FROM source_choice JOIN harvest_tasks USING (series_id, crop, report_month)
    WHERE NOT known_missing
)
SELECT series_id, crop, report_month,
       CASE WHEN known_missing THEN 'known_missing'
            WHEN has_page IS NULL THEN 'page_error'
            WHEN kind IS NULL THEN 'no_link'
            WHEN file_id IS NULL THEN 'download_error'
            WHEN kind = 'txt' THEN if(outcome = 'ok', 'saved_text', 'markers_not_found')
            WHEN has_cells IS NULL THEN 'bad_workbook'
            WHEN has_title THEN 'saved_sheets'
            ELSE 'no_matching_sheet'
       END AS status,
       link_url, file_id,
       CASE WHEN status LIKE 'saved%' THEN
           'data/raw/' || crop || '/' || crop || strftime(report_month, '_%Y_%m.') || kind
       END AS saved_path
FROM harvest_tasks
LEFT JOIN chosen USING (series_id, crop, report_month)
LEFT JOIN downloads USING (series_id, link_url)
LEFT JOIN crop_sections USING (file_id, crop)
LEFT JOIN (SELECT DISTINCT file_id, true AS has_cells FROM report_cells) USING (file_id)
LEFT JOIN (SELECT DISTINCT file_id, crop, true AS has_title FROM matching_sheets) USING (file_id, crop)

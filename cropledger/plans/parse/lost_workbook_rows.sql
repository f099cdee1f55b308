-- The current workbooks that are not the origin of their panel month.
WITH results AS (
    SELECT series_id, crop, report_month, bool_or(status = 'ok') AS parsed FROM sheet_measure_values GROUP BY ALL
)
SELECT series_id, crop, report_month, save_id,
       CASE WHEN parsed IS NULL THEN 'no_rules' WHEN parsed THEN 'text_preferred' ELSE 'rejected' END AS reason
FROM saved_file_index
LEFT JOIN results USING (series_id, crop, report_month)
LEFT JOIN build_monthly_panel USING (series_id, crop, report_month)
WHERE kind = 'xls' AND origin IS DISTINCT FROM 'xls'

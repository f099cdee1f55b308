-- The rejected measures with their source and reason, without the evidence that is shown beside them.
SELECT series_id, crop, report_month, origin, measure_name, coalesce(entry_id, save_id) AS source_id, status AS reason
FROM all_measures
LEFT JOIN (SELECT *, kind AS origin FROM saved_file_index) USING (series_id, crop, report_month, origin)
WHERE status <> 'ok'

-- The sections that were found, with their download's series and month.
SELECT DISTINCT file_id, crop, series_id, report_month, section
FROM crop_sections JOIN report_files USING (file_id)
WHERE outcome = 'ok'

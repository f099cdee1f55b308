-- The current text files with their bodies.
SELECT files.series_id, crop, report_month, save_id, body
FROM saved_file_index AS files JOIN saved_files USING (save_id)
WHERE kind = 'txt'

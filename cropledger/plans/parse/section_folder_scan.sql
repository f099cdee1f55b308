-- The current texts that are not empty, unchanged.
SELECT series_id, crop, report_month, body, strlen(body) AS size_bytes FROM current_texts WHERE body <> ''

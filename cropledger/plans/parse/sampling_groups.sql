-- The current files of each group that the spot check draws from.
SELECT crop, kind, year(report_month) AS report_year, list(save_id ORDER BY save_id) AS save_ids
FROM saved_file_index
GROUP BY ALL

-- For each current file and measure, the latest label rule that had begun by its month.
SELECT series_id, report_month, save_id, label_rules.*
FROM saved_file_index JOIN label_rules USING (crop, kind)
WHERE valid_from <= report_month
QUALIFY row_number() OVER (PARTITION BY save_id, measure_name ORDER BY valid_from DESC, rule_id DESC) = 1

-- The first ten and last ten files of each folder and kind.
SELECT series_id, crop, kind, report_month,
       (row_number() OVER (PARTITION BY series_id, crop, kind ORDER BY report_month))::INTEGER AS file_no,
       (count(*) OVER (PARTITION BY series_id, crop, kind))::INTEGER AS file_count, file_path
FROM saved_file_index
QUALIFY file_no <= 10 OR file_count - file_no < 10

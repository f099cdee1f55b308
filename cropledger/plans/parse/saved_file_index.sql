-- The newest save of each properly named file.
SELECT series_id, name.crop, make_date(name.year::INTEGER, name.month::INTEGER, 1) AS report_month, name.kind,
       arg_max(save_id, (saved_at, save_id)) AS save_id, arg_max(file_path, (saved_at, save_id)) AS file_path,
       count(*) AS saves
FROM (
    SELECT *, regexp_extract(file_path, '(?:^|/)(corn|cotton|soybean)_((?:19|20)\d\d)_(0[1-9]|1[0-2])\.(txt|xls)$',
                             ['crop', 'year', 'month', 'kind']) AS name
    FROM saved_files
)
WHERE name.crop <> ''
GROUP BY ALL

-- The months without a text between each folder's first and last text.
WITH months AS (
    SELECT series_id, crop,
           unnest(generate_series(min(report_month), max(report_month), INTERVAL 1 MONTH))::DATE AS report_month
    FROM saved_file_index WHERE kind = 'txt' GROUP BY series_id, crop
)
SELECT series_id, crop, report_month, count(kind) > 0 AS has_workbook,
       strftime(report_month, '%Y-%m') IN ('2013-10', '2019-01', '2025-10') AS known_missing
FROM months LEFT JOIN saved_file_index USING (series_id, crop, report_month)
GROUP BY ALL
HAVING count(*) FILTER (kind = 'txt') = 0

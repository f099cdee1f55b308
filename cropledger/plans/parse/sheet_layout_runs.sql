-- The runs of a pair's consecutive workbooks with equally wide grids.
WITH widths AS (
    SELECT series_id, crop, report_month, coalesce(max(width), 0) AS width
    FROM saved_file_index LEFT JOIN compact_sheets USING (series_id, crop, report_month)
    WHERE kind = 'xls' GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, crop ORDER BY report_month)
              - row_number() OVER (PARTITION BY series_id, crop, width ORDER BY report_month) AS run
    FROM widths
), runs AS (
    SELECT series_id, crop, width, run,
           min(report_month) AS first_month, max(report_month) AS last_month, count(*) AS files
    FROM numbered GROUP BY ALL
)
SELECT series_id, crop, first_month, last_month, width,
       lag(width) OVER (PARTITION BY series_id, crop ORDER BY first_month) AS previous_width, files
FROM runs

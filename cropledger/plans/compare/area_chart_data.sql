-- The areas since 2016 with their label positions.
SELECT series_id, crop, report_month,
       strftime(report_month - INTERVAL 1 YEAR, '%y/') || strftime(report_month, '%y') AS tick_label,
       planted_area, harvested_area, planted_area + 0.5 AS planted_label_y, harvested_area - 0.5 AS harvested_label_y
FROM annual_final
WHERE year(report_month) > 2015

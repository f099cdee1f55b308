-- The previous season's figures from each May of the calendar panel.
SELECT series_id, crop, report_month, (year(report_month) - 1) || strftime(report_month, '/%y') AS season,
       year_minus_1_yield AS yield,
       yield - lag(year_minus_1_yield) OVER (PARTITION BY series_id, crop ORDER BY report_month) AS yield_change,
       year_minus_1_planted_area AS planted_area, year_minus_1_harvested_area AS harvested_area,
       (1 - harvested_area / nullif(planted_area, 0)) * 100 AS abandonment
FROM calendar_panel
WHERE month(report_month) = 5

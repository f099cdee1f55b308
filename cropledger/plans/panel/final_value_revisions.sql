-- Each official May figure beside its restatement exactly one year later.
SELECT series_id, crop, (year(may.report_month) - 1) || strftime(may.report_month, '/%y') AS season, measure_name,
       may.year_minus_1 AS official_value, next_may.year_minus_2 AS restated_value,
       restated_value - official_value AS revision, revision / nullif(official_value, 0) * 100 AS revision_pct
FROM newest_measures AS may JOIN newest_measures AS next_may USING (series_id, crop, measure_name)
WHERE month(may.report_month) = 5 AND next_may.report_month = may.report_month + INTERVAL 1 YEAR
  AND official_value IS NOT NULL AND restated_value IS NOT NULL

-- The accepted measures of each month and origin side by side.
SELECT series_id, crop, report_month, origin, count(*)::INTEGER AS measures_ok,
       max(COLUMNS('^(?:year_minus|current_year).*')) FILTER (measure_name = 'planted_area') AS "\0_planted_area",
       max(COLUMNS('^(?:year_minus|current_year).*')) FILTER (measure_name = 'harvested_area') AS "\0_harvested_area",
       max(COLUMNS('^(?:year_minus|current_year).*')) FILTER (measure_name = 'yield') AS "\0_yield"
FROM all_measures
WHERE status = 'ok'
GROUP BY ALL

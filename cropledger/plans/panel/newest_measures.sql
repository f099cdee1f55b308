-- The newest loads with one row per measure.
SELECT series_id, crop, report_month,
       unnest(['planted_area', 'harvested_area', 'yield']) AS measure_name,
       unnest([*COLUMNS('^year_minus_2_')]) AS year_minus_2,
       unnest([*COLUMNS('^year_minus_1_')]) AS year_minus_1,
       unnest([*COLUMNS('^current_year_last_month_')]) AS current_year_last_month,
       unnest([*COLUMNS('^current_year_current_month_')]) AS current_year_current_month
FROM newest_loads

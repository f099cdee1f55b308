-- For each missing projection, the next report's repeat of it, else the season's latest earlier one.
WITH missing AS (
    SELECT series_id, crop, report_month, unnest(['planted_area', 'harvested_area', 'yield']) AS measure_name
    FROM calendar_panel
    EXCEPT
    SELECT series_id, crop, report_month, measure_name FROM newest_measures WHERE current_year_current_month IS NOT NULL
), donors AS (
    SELECT missing.*, donor.report_month AS source_month,
           if(source_month > missing.report_month, current_year_last_month, current_year_current_month)
               AS recovered_value
    FROM missing JOIN newest_measures AS donor USING (series_id, crop, measure_name)
    WHERE year(source_month - INTERVAL 4 MONTH) = year(missing.report_month - INTERVAL 4 MONTH)
      AND source_month <= missing.report_month + INTERVAL 1 MONTH AND recovered_value IS NOT NULL
    QUALIFY source_month = max(source_month) OVER (PARTITION BY series_id, crop, missing.report_month, measure_name)
)
SELECT series_id, crop, report_month, measure_name, recovered_value,
       CASE WHEN source_month > report_month THEN 'next_report'
            WHEN source_month < report_month THEN 'carried_forward'
            ELSE 'none'
       END AS recovered_by,
       source_month
FROM missing LEFT JOIN donors USING (series_id, crop, report_month, measure_name)

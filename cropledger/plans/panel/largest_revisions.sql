-- The ten largest relative changes of projection per crop, measure and report year.
WITH changes AS (
    SELECT *, year(report_month)::INTEGER AS report_year, current_year_last_month AS old_value,
           current_year_current_month AS new_value, round((new_value - old_value) / old_value * 100, 9) AS change_pct
    FROM newest_measures
    WHERE old_value > 0 AND new_value > 0 AND old_value <> new_value
)
SELECT crop, measure_name, report_year,
       (row_number() OVER (
           PARTITION BY crop, measure_name, report_year ORDER BY abs(change_pct) DESC, series_id, report_month
       ))::INTEGER AS rank_no,
       series_id, report_month, old_value, new_value, change_pct
FROM changes
QUALIFY rank_no <= 10

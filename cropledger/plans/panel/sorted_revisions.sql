-- All revision sizes of each crop, measure and calendar month in order, whose quantiles the sketches estimate.
SELECT crop, measure_name, month(report_month) AS calendar_month,
       list_sort(list(abs(current_year_current_month - current_year_last_month) / current_year_last_month * 100))
           AS sizes
FROM newest_measures
WHERE current_year_last_month > 0 AND current_year_current_month > 0
GROUP BY ALL

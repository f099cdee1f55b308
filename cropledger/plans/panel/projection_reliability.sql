-- The errors of the projections against the official figure of the following May.
WITH pairs AS (
    SELECT crop, measure_name, month(report.report_month)::INTEGER AS calendar_month,
           report.current_year_current_month AS projection, may.year_minus_1 AS final,
           abs((projection - final) / final * 100) AS error
    FROM newest_measures AS report JOIN newest_measures AS may USING (series_id, crop, measure_name)
    WHERE may.report_month = make_date(year(report.report_month) + (month(report.report_month) >= 5)::INTEGER, 5, 1)
      AND projection > 0 AND final > 0
)
SELECT crop, measure_name, calendar_month, count(*) AS pairs,
       count(*) FILTER (projection < final) AS too_low, count(*) FILTER (projection > final) AS too_high,
       avg(error) AS mean_abs_error, median(error) AS median_abs_error, sqrt(avg(error * error)) AS rms_error
FROM pairs
GROUP BY ALL

-- Every value with the season that it describes.
WITH dated AS (
    SELECT *, year(report_month) - (month(report_month) < 5)::INTEGER
              - CASE vintage WHEN 'year_minus_2' THEN 2 WHEN 'year_minus_1' THEN 1 ELSE 0 END AS start_year
    FROM newest_measures
    UNPIVOT (estimate FOR vintage IN (year_minus_2, year_minus_1, current_year_last_month, current_year_current_month))
)
SELECT series_id, crop, report_month, measure_name, vintage,
       printf('%d/%02d', start_year, (start_year + 1) % 100) AS season,
       (date_diff('month', make_date(start_year, 5, 1), report_month)
        - (vintage = 'current_year_last_month')::INTEGER)::INTEGER AS season_month,
       estimate, vintage = 'year_minus_1' AND month(report_month) = 5 AS official
FROM dated

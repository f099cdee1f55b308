-- Tasks and series per crop, report year and status.
SELECT *, tasks / sum(tasks) OVER (PARTITION BY crop, report_year) AS task_share
FROM (
    SELECT crop, year(report_month)::INTEGER AS report_year, status,
           count(*) AS tasks, count(DISTINCT series_id) AS series_count
    FROM harvest_reports GROUP BY ALL
)

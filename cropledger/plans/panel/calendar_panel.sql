-- The newest loads on each pair's gap-free calendar.
WITH months AS (
    SELECT series_id, crop,
           unnest(generate_series(min(report_month), max(report_month), INTERVAL 1 MONTH))::DATE AS report_month
    FROM monthly_rows GROUP BY series_id, crop
)
SELECT series_id, crop, report_month, origin,
       list_count([*COLUMNS('^(?:year_minus|current_year)')]) = 0 AS all_missing,
       COLUMNS('^(?:year_minus|current_year)')
FROM months LEFT JOIN newest_loads USING (series_id, crop, report_month)

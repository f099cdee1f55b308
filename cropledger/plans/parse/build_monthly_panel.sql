-- The preferred parsed row of each month, on a gap-free calendar.
WITH winners AS (
    SELECT * EXCLUDE (measures_ok), count(*) OVER month AS origins
    FROM parsed_rows
    WINDOW month AS (PARTITION BY series_id, crop, report_month)
    QUALIFY row_number() OVER (month ORDER BY list_position(['txt', 'xls', 'manual'], origin)) = 1
), months AS (
    SELECT series_id, crop,
           unnest(generate_series(min(report_month), max(report_month), INTERVAL 1 MONTH))::DATE AS report_month
    FROM parsed_rows GROUP BY series_id, crop
)
SELECT series_id, crop, report_month, origin, coalesce(origins, 0)::INTEGER AS candidates,
       COLUMNS('^(?:year_minus|current_year)')
FROM months LEFT JOIN winners USING (series_id, crop, report_month)

-- The months with more than one load.
SELECT series_id, crop, report_month, count(*) AS loads, string_agg(DISTINCT origin, ',' ORDER BY origin) AS origins,
       count(DISTINCT [*COLUMNS('^(?:year_minus|current_year)')]) AS variants,
       arg_max(row_id, (loaded_at, row_id)) AS newest_row_id
FROM finite_loads
GROUP BY ALL
HAVING loads > 1

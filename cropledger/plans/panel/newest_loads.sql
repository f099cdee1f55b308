-- The newest load of each series, crop and month.
SELECT * FROM finite_loads
QUALIFY row_number() OVER (PARTITION BY series_id, crop, report_month ORDER BY loaded_at DESC, row_id DESC) = 1

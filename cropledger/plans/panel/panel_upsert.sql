-- The newest load of each month, against the newest one loaded before 2020.
WITH states AS (
    SELECT *, [*COLUMNS('^(?:year_minus|current_year)')] AS state,
           loaded_at < TIMESTAMPTZ '2020-01-01 00:00:00+00' AS is_early
    FROM finite_loads
), stored AS (
    SELECT series_id, crop, report_month, arg_max(state, (loaded_at, row_id)) AS stored_state
    FROM states WHERE is_early GROUP BY ALL
)
SELECT series_id, crop, report_month, row_id, origin,
       CASE WHEN stored_state IS NULL THEN 'inserted'
            WHEN is_early THEN 'kept'
            WHEN stored_state IS NOT DISTINCT FROM state THEN 'unchanged'
            ELSE 'updated'
       END AS change_kind,
       COLUMNS('^(?:year_minus|current_year)')
FROM states SEMI JOIN newest_loads USING (row_id) LEFT JOIN stored USING (series_id, crop, report_month)

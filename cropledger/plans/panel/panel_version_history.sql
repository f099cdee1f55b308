-- The runs of equal values among each month's loads.
WITH states AS (
    SELECT *, [*COLUMNS('^(?:year_minus|current_year)')] AS state FROM finite_loads
), marked AS (
    SELECT *, lag(state) OVER (PARTITION BY series_id, crop, report_month ORDER BY loaded_at, row_id) AS state_before,
           state IS DISTINCT FROM state_before AS is_new
    FROM states
), numbered AS (
    SELECT *,
           count_if(is_new) OVER (PARTITION BY series_id, crop, report_month ORDER BY loaded_at, row_id) AS version_no
    FROM marked
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY series_id, crop, report_month, version_no) AS loads FROM numbered
)
SELECT series_id, crop, report_month, version_no::INTEGER AS version_no, row_id, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY series_id, crop, report_month ORDER BY version_no) AS valid_to, loads,
       CASE WHEN version_no > 1 THEN
           len(list_filter(range(1, 13), lambda i: state[i] IS DISTINCT FROM state_before[i]))::INTEGER
       END AS changed_values
FROM counted
WHERE is_new

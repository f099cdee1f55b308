-- The three lists of each month's newest hand-entered row, spread over the vintages.
WITH lists AS (
    SELECT *, unnest(['planted_area', 'harvested_area', 'yield']) AS measure_name,
           unnest([planted_values, harvested_values, yield_values]) AS entered
    FROM (
        SELECT * FROM manual_rows
        QUALIFY row_number() OVER (
            PARTITION BY series_id, crop, report_month ORDER BY entered_at DESC, entry_id DESC) = 1
    )
), read AS (
    SELECT *, CASE WHEN len(entered) = 4 THEN list_transform(entered, lambda x: if(isfinite(x), x, NULL)) END AS numbers
    FROM lists
)
SELECT series_id, crop, report_month, measure_name, entry_id, if(numbers IS NULL, 'bad_count', 'ok') AS status,
       numbers[1] AS year_minus_2, numbers[2] AS year_minus_1,
       numbers[3] AS current_year_last_month, numbers[4] AS current_year_current_month
FROM read

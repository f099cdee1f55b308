-- The latest estimate of each published figure among the loads made before its day.
WITH figures AS (
    SELECT *, list_position(['planted_area', 'harvested_area', 'yield'], statistic) AS measure_no
    FROM published_figures WHERE measure_no IS NOT NULL
), known AS (
    SELECT figure_id, season, measure_no, row_id, report_month, year(report_month - INTERVAL 4 MONTH) AS own_year,
           [*COLUMNS('^current_year_current_month')] AS own, [*COLUMNS('^year_minus_1')] AS previous,
           [*COLUMNS('^year_minus_2')] AS older
    FROM figures JOIN finite_loads USING (series_id, crop)
    WHERE make_timestamp(epoch_us(loaded_at)) < published_on
    QUALIFY row_number() OVER (PARTITION BY figure_id, report_month ORDER BY loaded_at DESC, row_id DESC) = 1
), latest AS (
    SELECT figure_id, row_id, report_month,
           CASE season WHEN printf('%d/%02d', own_year, (own_year + 1) % 100) THEN own[measure_no]
                       WHEN printf('%d/%02d', own_year - 1, own_year % 100) THEN previous[measure_no]
                       WHEN printf('%d/%02d', own_year - 2, (own_year - 1) % 100) THEN older[measure_no]
           END AS estimate
    FROM known
    WHERE estimate IS NOT NULL
    QUALIFY report_month = max(report_month) OVER (PARTITION BY figure_id)
)
SELECT figure_id, if(isfinite(amount), amount, NULL) AS published, row_id, report_month, estimate
FROM figures LEFT JOIN latest USING (figure_id)

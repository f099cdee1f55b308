-- The runs of empty months since 1995, split by the known-missing ones.
WITH months AS (
    SELECT *, all_missing AND strftime(report_month, '%Y-%m') NOT IN ('2013-10', '2019-01', '2025-10') AS is_gap,
           count_if(NOT is_gap) OVER (PARTITION BY series_id, crop ORDER BY report_month) AS run
    FROM calendar_panel
    WHERE year(report_month) >= 1995
)
SELECT series_id, crop, min(report_month) AS gap_start, max(report_month) AS gap_end, count(*)::INTEGER AS gap_months,
       count_if(month(report_month) = 5)::INTEGER AS mays_lost
FROM months
WHERE is_gap
GROUP BY series_id, crop, run

-- Whether each pair's latest empty months are the known-missing ones within its span.
WITH months AS (
    SELECT *, strftime(report_month, '%Y-%m') IN ('2013-10', '2019-01', '2025-10') AS expected,
           if(all_missing, count_if(all_missing) OVER (pair ORDER BY report_month DESC), NULL) AS from_last,
           count_if(expected) OVER pair AS gaps
    FROM calendar_panel
    WINDOW pair AS (PARTITION BY series_id, crop)
)
SELECT series_id, crop, min(report_month) AS first_month, max(report_month) AS last_month,
       count(from_last)::INTEGER AS empty_months,
       coalesce(string_agg(report_month::VARCHAR, ',' ORDER BY report_month) FILTER (from_last <= 3), '') AS last_empty,
       max(gaps)::INTEGER AS expected_gaps,
       count(*) FILTER (expected AND from_last <= gaps) = max(gaps) AS passes
FROM months
GROUP BY ALL

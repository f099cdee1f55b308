-- The current texts that equal an earlier month's.
SELECT series_id, crop, report_month, save_id, min(report_month) OVER same AS first_month, count(*) OVER same AS copies
FROM current_texts
WHERE body <> ''
WINDOW same AS (PARTITION BY series_id, crop, body)
QUALIFY report_month > first_month

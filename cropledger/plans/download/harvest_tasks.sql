-- Every series, crop and month that an accepted request covers, owned by the newest such request.
SELECT series_id, crop, month::DATE AS report_month, request_id,
       strftime(month, '%Y-%m') IN ('2013-10', '2019-01', '2025-10') AS known_missing,
       CASE WHEN NOT known_missing THEN base_url || '?date=' || strftime(month, '%Y-%m') END AS query_url
FROM harvest_requests
JOIN request_validation USING (request_id),
     unnest(crops) AS asked_crops(crop),
     unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS asked_months(month)
WHERE problem IS NULL
QUALIFY row_number() OVER (PARTITION BY series_id, crop, month ORDER BY requested_at DESC, request_id DESC) = 1

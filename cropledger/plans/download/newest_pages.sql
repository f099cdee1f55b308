-- The newest served listing page of each series and month.
SELECT fetch_id, series_id, report_month
FROM listing_pages
WHERE http_status = 200 AND html IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, report_month ORDER BY fetched_at DESC, fetch_id DESC) = 1

-- Page fetches and their failures per series and UTC hour.
SELECT series_id, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start, count(*) AS fetches,
       count(*) FILTER (http_status IS NULL) AS timeouts, count(*) FILTER (http_status <> 200) AS http_errors,
       count(*) FILTER (http_status = 200 AND coalesce(html, '') = '') AS empty_pages,
       (timeouts + http_errors + empty_pages) / fetches AS failure_rate
FROM (SELECT DISTINCT * FROM listing_pages)
GROUP BY series_id, window_start

-- Each listed link with the earliest download of its address within ten minutes.
SELECT fetch_id, link_url, file_id, http_status,
       (epoch_us(files.fetched_at) - epoch_us(links.fetched_at)) / 1e6 AS wait_seconds
FROM fetched_links AS links
LEFT JOIN report_files AS files ON files.series_id = links.series_id AND files.url = link_url
    AND epoch_us(files.fetched_at) - epoch_us(links.fetched_at) BETWEEN 0 AND 600000000
QUALIFY row_number() OVER (PARTITION BY fetch_id, link_url ORDER BY files.fetched_at, file_id) = 1

-- The addresses that failed tasks wait for, with the attempts made on each.
WITH needed AS (
    SELECT series_id, if(status = 'page_error', 'page', 'file') AS url_kind,
           if(status = 'page_error', query_url, link_url) AS url, count(*) AS tasks
    FROM harvest_reports JOIN harvest_tasks USING (series_id, crop, report_month)
    WHERE status IN ('page_error', 'download_error', 'bad_workbook')
    GROUP BY ALL
), fetches AS (
    SELECT series_id, 'page' AS url_kind, url, fetch_id AS id, fetched_at, http_status FROM listing_pages
    UNION
    SELECT series_id, 'file', url, file_id, fetched_at, http_status FROM report_files
)
SELECT series_id, url_kind, url, tasks, count(id) AS attempts,
       last(http_status ORDER BY fetched_at, id) AS last_status
FROM needed LEFT JOIN fetches USING (series_id, url_kind, url)
GROUP BY ALL

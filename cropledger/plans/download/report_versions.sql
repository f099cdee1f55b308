-- The runs of equal texts that each address served.
WITH marked AS (
    SELECT *, body IS DISTINCT FROM lag(body) OVER (PARTITION BY series_id, url ORDER BY fetched_at, file_id) AS is_new
    FROM (SELECT DISTINCT * FROM report_files WHERE kind = 'txt' AND http_status = 200 AND body IS NOT NULL)
), numbered AS (
    SELECT *, (count_if(is_new) OVER (PARTITION BY series_id, url ORDER BY fetched_at, file_id))::INTEGER AS version_no
    FROM marked
), versions AS (
    SELECT series_id, url, version_no, max(file_id) FILTER (is_new) AS file_id,
           min(fetched_at) AS valid_from, count(*) AS fetches
    FROM numbered GROUP BY ALL
)
SELECT series_id, url, version_no, file_id, valid_from,
       lead(valid_from) OVER (PARTITION BY series_id, url ORDER BY version_no) AS valid_to, fetches
FROM versions

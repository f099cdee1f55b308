-- For each address, the least and the number of the addresses that equal texts lead to.
WITH RECURSIVE served AS (
    SELECT DISTINCT series_id, url, body FROM report_files WHERE kind = 'txt' AND http_status = 200 AND body <> ''
), linked AS (
    SELECT DISTINCT series_id, one.url AS reached, another.url AS next_url
    FROM served AS one JOIN served AS another USING (series_id, body)
), reach AS (
    SELECT series_id, url, url AS reached FROM served
    UNION
    SELECT series_id, url, next_url FROM reach JOIN linked USING (series_id, reached)
)
SELECT series_id, url, min(reached) AS group_url, count(DISTINCT reached) AS group_size FROM reach GROUP BY ALL

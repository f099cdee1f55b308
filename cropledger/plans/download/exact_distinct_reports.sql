-- The exact numbers of text downloads, addresses and texts, which the sketches estimate.
SELECT coalesce(year::VARCHAR, 'all') AS report_year, count(*) AS row_count,
       count(DISTINCT url) AS distinct_urls, count(DISTINCT body) AS distinct_bodies
FROM (SELECT *, year(report_month) AS year FROM report_files)
WHERE kind = 'txt' AND http_status = 200 AND body IS NOT NULL
GROUP BY ROLLUP (year)

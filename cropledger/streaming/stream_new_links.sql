-- The first and last fetch that showed each link of a series.
SELECT series_id, link_url, arg_min(fetch_id, (fetched_at, fetch_id)) AS fetch_id,
       arg_min(report_month, (fetched_at, fetch_id)) AS report_month,
       min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM fetched_links
GROUP BY ALL

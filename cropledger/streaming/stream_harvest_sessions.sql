-- Each series' fetches, split at pauses of more than thirty minutes.
WITH paused AS (
    SELECT *, epoch_us(fetched_at)
              - lag(epoch_us(fetched_at)) OVER (PARTITION BY series_id ORDER BY fetched_at, fetch_id) AS pause
    FROM (SELECT DISTINCT * FROM listing_pages)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000)
              OVER (PARTITION BY series_id ORDER BY fetched_at, fetch_id) AS session_no
    FROM paused
)
SELECT series_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS fetches,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
       arg_max(report_month, (fetched_at, fetch_id)) AS stopped_month
FROM numbered
GROUP BY series_id, session_no

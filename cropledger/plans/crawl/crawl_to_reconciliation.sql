-- The annual table and its verdicts, with the crawled panel in place of the loads.
WITH monthly_rows AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id, 0 AS loaded_at FROM crawl_to_panel
)
SELECT annual.*,
       (count(*) FILTER (verdict = 'match'))::INTEGER AS matches,
       (count(*) FILTER (verdict = 'mismatch'))::INTEGER AS mismatches,
       (count(*) FILTER (verdict = 'preliminary'))::INTEGER AS excused
FROM {{annual_final}} AS annual LEFT JOIN {{reconcile_published}} USING (series_id, crop, season)
GROUP BY ALL

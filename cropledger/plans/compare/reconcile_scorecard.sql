-- The verdicts per crop and statistic, per crop, and overall.
SELECT coalesce(crop, 'all') AS crop, coalesce(statistic, 'all') AS statistic, count(*) AS figures,
       count(*) FILTER (verdict = 'match') AS matches, count(*) FILTER (verdict = 'mismatch') AS mismatches,
       count(*) FILTER (verdict = 'preliminary') AS excused, count(*) FILTER (verdict = 'unmatched') AS unmatched,
       matches / nullif(matches + mismatches, 0) AS match_rate,
       count(DISTINCT series_id) FILTER (verdict = 'mismatch') AS failing_series
FROM reconcile_published
GROUP BY ROLLUP (crop, statistic)

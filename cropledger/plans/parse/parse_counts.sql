-- Files and accepted measures per folder and kind.
SELECT series_id, crop, kind, count(DISTINCT save_id) AS files,
       count(*) FILTER (measure_name = 'planted_area') AS planted_ok,
       count(*) FILTER (measure_name = 'harvested_area') AS harvested_ok,
       count(*) FILTER (measure_name = 'yield') AS yield_ok,
       files = planted_ok AND files = harvested_ok AND files = yield_ok AS counts_agree
FROM saved_file_index
LEFT JOIN (SELECT *, origin AS kind FROM all_measures WHERE status = 'ok') USING (series_id, crop, report_month, kind)
GROUP BY series_id, crop, kind

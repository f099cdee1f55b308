-- The yields with whole-number labels and every second season's name.
SELECT series_id, crop, report_month, yield,
       try_cast(trunc(yield) AS BIGINT) AS yield_label, yield_label + 10 AS label_y,
       if(row_number() OVER (PARTITION BY series_id, crop ORDER BY report_month) % 2 = 0, season, NULL) AS tick_label
FROM annual_final

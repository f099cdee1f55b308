-- The abandonment bars. Labels are rounded in whole billionths, so that ties are exact and go to the even digit.
WITH bars AS (
    SELECT *, (row_number() OVER (PARTITION BY series_id, crop ORDER BY report_month) - 1)::INTEGER AS bar_x,
           round(abs(abandonment) * 1e9)::HUGEINT AS billionths,
           (billionths + 4999999 + billionths // 10000000 % 2) // 10000000 AS hundredths
    FROM annual_final
)
SELECT series_id, crop, report_month, bar_x, abandonment,
       if(abandonment < 0 AND hundredths > 0, '-', '') || (hundredths // 100) || '.'
           || lpad((hundredths % 100)::VARCHAR, 2, '0') AS bar_label,
       abandonment + 1 AS label_y, if(bar_x % 2 = 0 AND bar_x < 35, season, NULL) AS tick_label
FROM bars

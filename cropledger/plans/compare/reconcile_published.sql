-- The latest edition of each published figure against the annual table.
SELECT series_id, crop, season, statistic, if(isfinite(amount), amount, NULL) AS published, preliminary,
       CASE statistic WHEN 'planted_area' THEN planted_area WHEN 'harvested_area' THEN harvested_area
                      WHEN 'yield' THEN yield WHEN 'abandonment' THEN abandonment END AS derived,
       round(derived - published, 9) AS difference,
       CASE WHEN difference IS NULL THEN 'unmatched'
            WHEN abs(difference) <= 0.5 THEN 'match'
            WHEN preliminary THEN 'preliminary'
            ELSE 'mismatch'
       END AS verdict
FROM published_figures LEFT JOIN annual_final USING (series_id, crop, season)
QUALIFY row_number() OVER (
    PARTITION BY series_id, crop, season, statistic ORDER BY published_on DESC, figure_id DESC) = 1

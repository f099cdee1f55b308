-- The latest edition of each production figure against harvested area times yield, within one percent.
SELECT series_id, crop, season, statistic, published, preliminary,
       harvested_area * yield / if(crop = 'cotton', 480, 1) AS derived, round(derived - published, 9) AS difference,
       CASE WHEN difference IS NULL THEN 'unmatched'
            WHEN abs(difference) <= 0.01 * abs(published) THEN 'match'
            WHEN preliminary THEN 'preliminary'
            ELSE 'mismatch'
       END AS verdict
FROM (SELECT * EXCLUDE (derived, difference, verdict) FROM reconcile_published WHERE statistic = 'production')
LEFT JOIN annual_final USING (series_id, crop, season)

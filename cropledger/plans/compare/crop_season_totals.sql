-- The complete annual rows of all series added up.
SELECT crop, season, count(*) AS series_count, sum(planted_area) AS planted_area, sum(harvested_area) AS harvested_area,
       sum(yield * harvested_area) / sum(harvested_area) AS yield,
       round((1 - sum(harvested_area) / sum(planted_area)) * 100, 9) AS abandonment
FROM annual_final
WHERE planted_area > 0 AND harvested_area > 0 AND yield > 0
GROUP BY crop, season

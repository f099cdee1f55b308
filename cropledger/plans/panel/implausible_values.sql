-- Each vintage of each newest load, once per problem that it has.
WITH typical AS (
    SELECT series_id, crop, median(current_year_current_month_yield) AS typical
    FROM newest_loads WHERE current_year_current_month_yield > 0 GROUP BY ALL
), vintages AS (
    SELECT series_id, crop, report_month,
           unnest(['year_minus_2', 'year_minus_1', 'current_year_last_month', 'current_year_current_month']) AS vintage,
           unnest([*COLUMNS('_planted_area$')]) AS planted_area,
           unnest([*COLUMNS('_harvested_area$')]) AS harvested_area,
           unnest([*COLUMNS('_yield$')]) AS yield
    FROM newest_loads
)
SELECT series_id, crop, report_month, vintage, problem, planted_area, harvested_area, yield
FROM vintages LEFT JOIN typical USING (series_id, crop),
     unnest(['negative_value', 'zero_planted', 'harvested_over_planted', 'yield_off_scale']) AS problems(problem)
WHERE CASE problem
          WHEN 'negative_value' THEN planted_area < 0 OR harvested_area < 0 OR yield < 0
          WHEN 'zero_planted' THEN planted_area = 0
          WHEN 'harvested_over_planted' THEN harvested_area > planted_area
          ELSE yield > 0 AND (yield > 3 * typical.typical OR yield < typical.typical / 3)
      END

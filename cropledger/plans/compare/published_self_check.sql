-- Each edition's abandonment rate against the one that follows from its areas.
WITH amounts AS (
    SELECT * REPLACE (if(isfinite(amount), amount, NULL) AS amount) FROM published_figures
    QUALIFY figure_id = max(figure_id) OVER (PARTITION BY series_id, crop, season, published_on, statistic)
), editions AS (
    SELECT series_id, crop, season, published_on,
           max(amount) FILTER (statistic = 'planted_area') AS planted_area,
           max(amount) FILTER (statistic = 'harvested_area') AS harvested_area,
           max(amount) FILTER (statistic = 'abandonment') AS abandonment
    FROM amounts GROUP BY ALL
)
SELECT *, (1 - harvested_area / nullif(planted_area, 0)) * 100 AS recomputed,
       abs(round(recomputed - abandonment, 9)) <= 0.5 AS consistent
FROM editions

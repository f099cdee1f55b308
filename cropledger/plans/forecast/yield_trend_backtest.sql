-- Each yield against the least-squares line through its pair's earlier yields.
SELECT series_id, crop, own.season, count(*)::INTEGER AS prior_seasons, own.yield,
       regr_intercept(prior.yield, year(prior.report_month) - year(own.report_month)) AS trend_yield,
       if(trend_yield > 0, own.yield / trend_yield, NULL) AS yield_to_trend
FROM annual_final AS own JOIN annual_final AS prior USING (series_id, crop)
WHERE own.yield > 0 AND prior.yield > 0 AND prior.report_month < own.report_month
GROUP BY series_id, crop, own.season, own.yield
HAVING count(*) >= 5

SELECT DISTINCT * REPLACE (CASE WHEN NOT isnan(revenue_usd) THEN revenue_usd END AS revenue_usd)
FROM visits

-- Each visit once, with exact revenue (0 if missing).
SELECT DISTINCT *, coalesce(try_cast(revenue_usd AS DECIMAL(18, 2)), 0) AS amount
FROM visits

-- Each marketing report once, with exact spend.
SELECT DISTINCT * REPLACE (try_cast(ad_spend_usd AS DECIMAL(18, 2)) AS ad_spend_usd)
FROM marketing_funnel

WITH planned AS (
    SELECT campaign_id, yearmonth, sum(leads)::BIGINT AS planned_leads, round(sum(ad_spend_usd), 2) AS planned_spend
    FROM ({{project_funnel}})
    GROUP BY ALL
), reported AS (
    SELECT campaign_id, yearmonth, coalesce(sum(leads), 0)::BIGINT AS actual_leads,
           coalesce(sum(ad_spend_usd), 0)::DOUBLE AS actual_spend
    FROM ({{distinct_reports}})
    WHERE campaign_id IS NOT NULL AND yearmonth IS NOT NULL
    GROUP BY ALL
)
SELECT campaign_id, yearmonth,
       CASE WHEN planned.yearmonth IS NULL THEN 'actual_only'
            WHEN reported.yearmonth IS NULL THEN 'plan_only' ELSE 'both' END AS coverage,
       planned_leads, planned_spend, actual_leads, actual_spend,
       actual_leads / nullif(planned_leads, 0) AS lead_attainment
FROM planned FULL JOIN reported USING (campaign_id, yearmonth)

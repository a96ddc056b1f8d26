WITH months AS (
    SELECT *, unnest(range(date_diff('month', start_date, coalesce(end_date, DATE '2024-12-31')) + 1)) AS k
    FROM campaigns
    WHERE base_leads IS NOT NULL
), cells AS (
    SELECT *, date_trunc('month', start_date) + to_months(k) AS month_start,
           [0.75, 0.80, 0.95, 1.10, 1.15, 1.05, 0.90, 0.88, 1.00, 1.10, 1.20, 1.25][month(month_start)]::DOUBLE
               AS season,
           unnest((SELECT list(channels) FROM channels), recursive := true)
    FROM months
)
SELECT campaign_id, strftime(month_start, '%Y-%m') AS yearmonth, channel, clinic_id,
       greatest(trunc(base_leads * lead_share * season * (1 + 0.18::DOUBLE * (k / 12))), 0)::BIGINT AS leads,
       greatest(trunc(leads * consult_rate), 0)::BIGINT AS consultations,
       greatest(trunc(consultations * close_rate), 0)::BIGINT AS new_patients,
       greatest(round(leads * cost_per_lead, 2), 0) AS ad_spend_usd
FROM cells

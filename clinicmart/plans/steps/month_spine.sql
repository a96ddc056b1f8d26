SELECT campaign_id,
       unnest(generate_series(date_trunc('month', start_date), coalesce(end_date, DATE '2024-12-31'),
                              INTERVAL 1 MONTH))::DATE AS month_start
FROM campaigns

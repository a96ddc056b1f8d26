SELECT count(*) AS appointments,
       avg((no_show IS NOT DISTINCT FROM 'No')::INT) AS show_up_rate,
       avg(is_first_visit::INT) AS first_visit_share,
       avg(amount) FILTER (no_show = 'No' AND NOT isnan(revenue_usd)) AS avg_attended_revenue,
       coalesce(sum(amount) FILTER (no_show = 'No'), 0)::DOUBLE AS total_attended_revenue,
       avg(booking_lead_days) AS avg_lead_days
FROM ({{log_with_amounts}})

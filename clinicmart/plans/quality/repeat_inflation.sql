SELECT yearmonth,
       count(*) AS delivered_rows,
       count(*) FILTER (is_current) AS current_appointments,
       sum(amount)::DOUBLE AS delivered_revenue,
       sum(if(is_current, amount, 0))::DOUBLE AS current_revenue,
       delivered_revenue / nullif(current_revenue, 0) - 1 AS revenue_inflation
FROM (
    SELECT *, row_ord = max(row_ord) OVER (PARTITION BY appointment_id) AS is_current
    FROM ({{log_with_amounts}})
    WHERE appointment_id IS NOT NULL
)
WHERE yearmonth IS NOT NULL
GROUP BY yearmonth

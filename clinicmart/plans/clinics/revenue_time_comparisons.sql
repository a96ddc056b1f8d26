WITH monthly AS (
    SELECT clinic_id, treatment_category, yearmonth, date_trunc('month', appointment_day) AS month_start,
           sum(amount) AS total
    FROM ({{log_with_amounts}})
    WHERE clinic_id IS NOT NULL AND treatment_category IS NOT NULL AND yearmonth IS NOT NULL
    GROUP BY ALL
)
SELECT clinic_id, treatment_category, m.yearmonth,
       m.total::DOUBLE AS revenue,
       (sum(o.total) FILTER (o.month_start = m.month_start - INTERVAL 1 MONTH))::DOUBLE AS prior_month_revenue,
       (sum(o.total) FILTER (o.month_start = m.month_start - INTERVAL 1 YEAR))::DOUBLE AS prior_year_revenue,
       (sum(o.total) FILTER (o.month_start BETWEEN date_trunc('year', m.month_start) AND m.month_start))::DOUBLE
           AS ytd_revenue,
       revenue / nullif(prior_year_revenue, 0) AS yoy_ratio
FROM monthly m JOIN monthly o USING (clinic_id, treatment_category)
GROUP BY clinic_id, treatment_category, m.yearmonth, m.total

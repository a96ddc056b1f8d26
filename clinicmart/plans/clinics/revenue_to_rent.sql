WITH log AS ({{log_with_amounts}}), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT yearmonth) FROM log WHERE yearmonth IS NOT NULL)) AS yearmonth FROM clinics
)
SELECT clinic_id, yearmonth, coalesce(sum(amount), 0)::DOUBLE AS revenue, monthly_rent_usd,
       revenue / nullif(monthly_rent_usd, 0) AS revenue_to_rent,
       revenue / nullif(capacity_chairs, 0) AS revenue_per_chair
FROM grid LEFT JOIN log USING (clinic_id, yearmonth)
GROUP BY clinic_id, yearmonth, monthly_rent_usd, capacity_chairs

SELECT clinic_id,
       first(clinic_tier ORDER BY row_ord) AS clinic_tier,
       (sum(amount) FILTER (no_show = 'No'))::DOUBLE AS attended_revenue
FROM ({{log_with_amounts}})
WHERE clinic_id IS NOT NULL
GROUP BY clinic_id
HAVING bool_or(no_show = 'No')

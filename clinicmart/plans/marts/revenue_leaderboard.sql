SELECT clinic_id, sum(amount)::DOUBLE AS revenue, row_number() OVER (ORDER BY sum(amount) DESC, clinic_id) AS sort_pos
FROM ({{log_with_amounts}})
WHERE clinic_id IS NOT NULL
GROUP BY clinic_id

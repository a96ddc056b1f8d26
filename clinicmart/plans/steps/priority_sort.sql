SELECT clinic_tier, clinic_id, count(*) AS n_rows,
       row_number() OVER (ORDER BY list_position(['premium', 'standard'], clinic_tier) NULLS LAST,
                                   clinic_id NULLS LAST, clinic_tier NULLS LAST) AS sort_pos
FROM appointments
GROUP BY clinic_tier, clinic_id

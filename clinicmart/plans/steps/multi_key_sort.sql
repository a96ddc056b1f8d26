SELECT clinic_id, appointment_day, row_ord,
       row_number() OVER (ORDER BY clinic_id NULLS LAST, appointment_day NULLS LAST, row_ord) AS sort_pos
FROM appointments

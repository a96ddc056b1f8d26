SELECT row_ord, row_number() OVER (PARTITION BY patient_id ORDER BY row_ord) = 1 AS is_first_visit FROM appointments_raw

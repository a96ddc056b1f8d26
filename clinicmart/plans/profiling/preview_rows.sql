SELECT * FROM appointments_raw ORDER BY row_ord LIMIT 5

SELECT row_ord, t.treatment_name, category, base_price FROM appointments LEFT JOIN treatments t USING (treatment_id)

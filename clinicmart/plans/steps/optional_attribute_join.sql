SELECT row_ord, monthly_rent_usd FROM appointments LEFT JOIN clinics USING (clinic_id)

SELECT row_ord, round((appointment_day::DATE - opened_date) / 365, 1) AS years_open
FROM appointments LEFT JOIN ({{dim_clinics}}) USING (clinic_id)

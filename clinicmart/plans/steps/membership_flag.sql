SELECT row_ord, (clinic_id IN (SELECT clinic_id FROM clinics WHERE tier = 'premium')) IS TRUE AS is_premium
FROM appointments

SELECT row_ord, upper(clinic_tier[1]) || lower(clinic_tier[2:]) AS tier_label FROM appointments

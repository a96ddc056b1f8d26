SELECT row_ord, patient_id, clinic_id, appointment_day FROM ({{log_with_amounts}}) WHERE came AND is_first_visit

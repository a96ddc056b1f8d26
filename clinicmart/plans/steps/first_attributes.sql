SELECT patient_id, first_name, last_name, email, gender, age, clinic_id, acquisition_channel FROM ({{dim_patients}})

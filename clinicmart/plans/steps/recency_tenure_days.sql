SELECT patient_id, recency_days, tenure_days FROM ({{dim_patients}})

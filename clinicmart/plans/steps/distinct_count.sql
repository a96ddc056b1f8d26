SELECT patient_id, treatment_diversity FROM ({{dim_patients}})

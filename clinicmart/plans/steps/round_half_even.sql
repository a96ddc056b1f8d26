SELECT patient_id, avg_spend_per_visit AS avg_spend FROM ({{dim_patients}})

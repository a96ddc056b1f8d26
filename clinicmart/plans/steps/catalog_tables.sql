SELECT 'C0' || slot AS clinic_id, if(slot IN (1, 2, 6), 'premium', 'standard') AS tier, count(patient_id) AS patients
FROM range(1, 7) slots (slot) LEFT JOIN ({{stable_weighted_assign}}) USING (slot)
GROUP BY slot

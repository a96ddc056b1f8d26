SELECT visit_id, clinic_name, tier AS clinic_tier, c.city, c.state, treatment_name, category, base_price,
       acquisition_channel,
       tier IS NOT DISTINCT FROM 'premium' AS is_premium,
       v.clinic_id = p.clinic_id AS at_home_clinic
FROM ({{distinct_visits}}) v
LEFT JOIN clinics c ON c.clinic_id = v.clinic_id
LEFT JOIN treatments USING (treatment_id)
LEFT JOIN patients p USING (patient_id)

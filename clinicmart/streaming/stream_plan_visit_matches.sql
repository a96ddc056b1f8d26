SELECT DISTINCT plan_id, visit_id, patient_id, visit_date, (visit_date - start_date)::INT AS days_since_start
FROM care_plans JOIN visits USING (patient_id, treatment_id)
WHERE visit_date - start_date BETWEEN 0 AND 90

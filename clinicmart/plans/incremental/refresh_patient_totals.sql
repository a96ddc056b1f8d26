SELECT patient_id,
       arg_min(email, row_ord) AS email,
       arg_min(clinic_id, row_ord) AS clinic_id,
       min(appointment_day)::DATE AS first_visit_date,
       max(appointment_day)::DATE AS last_visit_date,
       count(appointment_id) AS total_appointments,
       count(*) FILTER (came) AS attended_visits,
       sum(amount)::DOUBLE AS lifetime_revenue,
       avg(satisfaction_score) FILTER (NOT isnan(satisfaction_score)) AS avg_satisfaction,
       count(DISTINCT treatment_category) AS treatment_diversity
FROM ({{log_with_amounts}})
WHERE patient_id IS NOT NULL
GROUP BY patient_id

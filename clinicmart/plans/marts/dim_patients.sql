WITH totals AS (
    SELECT patient_id,
           arg_min(first_name, row_ord) AS first_name,
           arg_min(last_name, row_ord) AS last_name,
           arg_min(email, row_ord) AS email,
           arg_min(gender, row_ord) AS gender,
           arg_min(age, row_ord) AS age,
           arg_min(clinic_id, row_ord) AS clinic_id,
           arg_min(acquisition_channel, row_ord) AS acquisition_channel,
           min(appointment_day)::DATE AS first_visit_date,
           max(appointment_day)::DATE AS last_visit_date,
           count(appointment_id) AS total_appointments,
           count(*) FILTER (came) AS attended_visits,
           sum(amount)::DOUBLE AS lifetime_revenue,
           round_even((sum(amount) FILTER (amount > 0))::DOUBLE / count(*) FILTER (amount > 0) * 100, 0) / 100
               AS avg_spend_per_visit,
           round_even(avg(satisfaction_score) FILTER (NOT isnan(satisfaction_score)) * 100, 0) / 100
               AS avg_satisfaction,
           count(DISTINCT treatment_category) AS treatment_diversity,
           floor(epoch(max(appointment_day) - min(appointment_day)) / 86400)::INT AS tenure_days
    FROM ({{log_with_amounts}})
    GROUP BY patient_id
)
SELECT totals.* EXCLUDE (tenure_days), recency_days, frequency, monetary, tenure_days,
       r_score, f_score, m_score, rfm_score, ltv_tier
FROM totals JOIN ({{rfm_segments}}) USING (patient_id)

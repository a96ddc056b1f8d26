SELECT patient_id, count(*) AS n_rows, count(appointment_id) AS appointments, sum(amount)::DOUBLE AS revenue
FROM ({{log_with_amounts}})
WHERE patient_id IS NOT NULL
GROUP BY patient_id

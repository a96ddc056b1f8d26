SELECT patient_id, min(appointment_day) AS first_seen, max(appointment_day) AS last_seen
FROM appointments
WHERE patient_id IS NOT NULL
GROUP BY patient_id

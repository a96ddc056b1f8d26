WITH log AS (SELECT *, appointment_day::DATE AS appt_date FROM ({{log_with_amounts}}))
SELECT d.clinic_id, d.appt_date,
       count(*) AS appointments_28d,
       avg((NOT came)::INT) AS no_show_rate_28d,
       sum(amount)::DOUBLE AS revenue_28d,
       count(DISTINCT patient_id) FILTER (came) AS active_patients_28d
FROM (SELECT DISTINCT clinic_id, appt_date FROM log) d
JOIN log ON log.clinic_id = d.clinic_id AND log.appt_date BETWEEN d.appt_date - 27 AND d.appt_date
GROUP BY d.clinic_id, d.appt_date

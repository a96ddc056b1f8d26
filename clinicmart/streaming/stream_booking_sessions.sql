WITH marked AS (
    SELECT *, scheduled_day > lag(scheduled_day) OVER (PARTITION BY patient_id ORDER BY scheduled_day)
                              + INTERVAL 30 MINUTE AS opens
    FROM appointments
    WHERE patient_id IS NOT NULL AND scheduled_day IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY patient_id ORDER BY scheduled_day) AS session_no FROM marked
)
SELECT patient_id, min(scheduled_day) AS session_start, max(scheduled_day) AS session_end, count(*) AS n_rows,
       max(appointment_day) AS furthest_appointment
FROM numbered
GROUP BY patient_id, session_no

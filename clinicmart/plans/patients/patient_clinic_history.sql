WITH marked AS (
    SELECT *, clinic_id IS DISTINCT FROM lag(clinic_id) OVER (PARTITION BY patient_id ORDER BY appointment_day, row_ord)
               AS moved
    FROM appointments
    WHERE patient_id IS NOT NULL AND clinic_id IS NOT NULL AND appointment_day IS NOT NULL
), numbered AS (
    SELECT *, sum(moved::INT) OVER (PARTITION BY patient_id ORDER BY appointment_day, row_ord)::BIGINT AS version_no
    FROM marked
)
SELECT patient_id, version_no, clinic_id,
       min(appointment_day) AS valid_from,
       lead(min(appointment_day)) OVER (PARTITION BY patient_id ORDER BY version_no) AS valid_to,
       version_no = max(version_no) OVER (PARTITION BY patient_id) AS is_current,
       count(*) AS appointments
FROM numbered
GROUP BY patient_id, version_no, clinic_id

WITH gaps AS (
    SELECT *, visit_date - lag(visit_date) OVER (PARTITION BY patient_id, treatment_id ORDER BY visit_date) AS gap
    FROM (SELECT DISTINCT patient_id, treatment_id, visit_date FROM visits JOIN patients USING (patient_id))
    WHERE treatment_id IS NOT NULL AND visit_date <= DATE '2024-12-31'
), rhythms AS (
    SELECT treatment_id, list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2]::INT AS usual_gap_days
    FROM gaps GROUP BY treatment_id
), courses AS (
    SELECT *, last_date + usual_gap_days AS due_date, max(last_date) OVER (PARTITION BY patient_id) AS last_seen
    FROM (SELECT patient_id, treatment_id, max(visit_date) AS last_date FROM gaps GROUP BY ALL)
    JOIN rhythms USING (treatment_id)
), overdue AS (
    SELECT * FROM courses WHERE due_date > last_seen AND due_date < DATE '2024-12-31'
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY due_date DESC, treatment_id) = 1
)
SELECT patient_id, clinic_id, email, treatment_id, last_date, usual_gap_days, due_date,
       (DATE '2024-12-31' - due_date)::INT AS days_overdue,
       row_number() OVER (PARTITION BY clinic_id ORDER BY due_date DESC, patient_id) AS call_order
FROM overdue JOIN patients USING (patient_id)

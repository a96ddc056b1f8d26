WITH RECURSIVE planned AS (
    SELECT plan_id, 1 AS visit_no, patient_id, treatment_id, start_date AS planned_date, gap_days
    FROM care_plans
    WHERE start_date IS NOT NULL
    UNION ALL
    SELECT plan_id, visit_no + 1, patient_id, treatment_id, planned_date + gap_days[visit_no], gap_days
    FROM planned
    WHERE planned_date + gap_days[visit_no] <= DATE '2024-12-31'
)
SELECT * EXCLUDE (gap_days), visit_no = 1 AS is_first_visit
FROM planned

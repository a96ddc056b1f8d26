WITH due AS (
    SELECT plan_id, planned_date,
           EXISTS (SELECT 1 FROM visits v
                   WHERE v.patient_id = p.patient_id AND v.treatment_id = p.treatment_id
                     AND abs(v.visit_date - p.planned_date) <= 7) AS kept
    FROM ({{expand_schedule}}) p
    WHERE plan_id IN (SELECT plan_id FROM care_plans WHERE start_date <= DATE '2024-12-31')
)
SELECT plan_id, count(*) AS due_visits, count(*) FILTER (kept) AS kept_visits, avg(kept::INT) AS adherence,
       min(planned_date) FILTER (NOT kept) AS first_missed_date
FROM due
GROUP BY plan_id

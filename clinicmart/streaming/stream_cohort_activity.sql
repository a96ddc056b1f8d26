WITH dated AS (
    SELECT patient_id, date_trunc('month', visit_date) AS activity,
           date_trunc('month', min(visit_date) OVER (PARTITION BY patient_id)) AS cohort
    FROM visits
    WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, strftime(activity, '%Y-%m') AS activity_month,
       date_diff('month', cohort, activity)::INT AS period_number, count(DISTINCT patient_id) AS active_patients,
       (SELECT count(DISTINCT patient_id) FROM dated WHERE cohort = d.cohort) AS cohort_size
FROM dated d
GROUP BY cohort, activity

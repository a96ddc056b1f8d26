WITH lapsed AS (
    SELECT patient_id
    FROM patients p
    WHERE greatest(first_visit_date, (SELECT max(visit_date) FROM visits WHERE patient_id = p.patient_id),
                   (SELECT max(start_date) FROM care_plans WHERE patient_id = p.patient_id)) < DATE '2023-01-01'
)
SELECT table_name, record_id, count(*) AS n_rows, patient_id, revenue_usd
FROM (
    SELECT 'visits' AS table_name, visit_id AS record_id,
           CASE WHEN lapsed.patient_id IS NULL THEN visits.patient_id END AS patient_id,
           CASE WHEN NOT isnan(revenue_usd) THEN revenue_usd END AS revenue_usd
    FROM visits LEFT JOIN lapsed ON visits.patient_id = lapsed.patient_id
    UNION ALL SELECT 'patients', patient_id, patient_id, NULL FROM patients ANTI JOIN lapsed USING (patient_id)
    UNION ALL SELECT 'care_plans', plan_id::VARCHAR, patient_id, NULL FROM care_plans ANTI JOIN lapsed USING (patient_id)
)
GROUP BY ALL

WITH member_months AS (
    SELECT patient_id, first_visit_date, acquisition_channel,
           unnest(range(date_diff('month', first_visit_date, DATE '2024-12-31') + 1))::INT AS period_number
    FROM patients
    WHERE acquisition_channel IS NOT NULL
), cells AS (
    SELECT strftime(first_visit_date, '%Y-%m') AS cohort_month, acquisition_channel, period_number,
           count(DISTINCT m.patient_id) AS cohort_size, count(DISTINCT v.patient_id) AS active_patients,
           coalesce(sum(amount), 0) AS total
    FROM member_months m
    LEFT JOIN ({{distinct_visits}}) v
      ON v.patient_id = m.patient_id AND date_diff('month', first_visit_date, visit_date) = period_number
    GROUP BY ALL
)
SELECT * EXCLUDE (total), total::DOUBLE AS revenue,
       (sum(total) OVER so_far)::DOUBLE AS cumulative_revenue,
       (sum(total) OVER so_far)::DOUBLE / cohort_size AS value_per_patient
FROM cells
WINDOW so_far AS (PARTITION BY cohort_month, acquisition_channel ORDER BY period_number)

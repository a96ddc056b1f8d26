WITH cohorts AS (
    SELECT patient_id, min(date_trunc('month', appointment_day)) AS cohort
    FROM appointments
    WHERE is_first_visit AND appointment_day IS NOT NULL
    GROUP BY patient_id
), cells AS (
    SELECT cohort, date_trunc('month', appointment_day) AS activity, count(DISTINCT patient_id) AS active_patients
    FROM appointments JOIN cohorts USING (patient_id)
    WHERE appointment_day IS NOT NULL AND no_show IS DISTINCT FROM 'Yes'
    GROUP BY ALL
)
SELECT strftime(cells.cohort, '%Y-%m') AS cohort_month_str,
       strftime(cells.activity, '%Y-%m') AS activity_month_str,
       date_diff('month', cells.cohort, cells.activity)::INT AS period_number,
       opening.active_patients AS cohort_size,
       cells.active_patients,
       round_even(cells.active_patients / opening.active_patients * 100 * 10, 0) / 10 AS retention_rate
FROM cells LEFT JOIN cells opening ON opening.cohort = cells.cohort AND opening.activity = cells.cohort

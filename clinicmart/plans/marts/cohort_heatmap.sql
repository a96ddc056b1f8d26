WITH cohorts AS (
    SELECT cohort_month_str, cohort_size,
           map(list(period_number), list(active_patients)) AS active,
           date_diff('month', (cohort_month_str || '-01')::DATE,
                     (SELECT max(appointment_day)::DATE FROM appointments WHERE patient_id IS NOT NULL)) AS seen
    FROM ({{cohort_retention}})
    WHERE cohort_size > 0
    GROUP BY cohort_month_str, cohort_size
), rates AS (
    SELECT *, [CASE WHEN k <= seen THEN coalesce(active[k::INT], 0) / cohort_size * 100 END FOR k IN range(1, 13)] AS m
    FROM cohorts
)
SELECT cohort_month_str, cohort_size,
       m[1] AS m1, m[2] AS m2, m[3] AS m3, m[4] AS m4, m[5] AS m5, m[6] AS m6,
       m[7] AS m7, m[8] AS m8, m[9] AS m9, m[10] AS m10, m[11] AS m11, m[12] AS m12
FROM rates

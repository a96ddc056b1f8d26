SELECT 'fact_appointments' AS table_name, count(*) AS n_rows, 36 AS n_columns FROM appointments
UNION ALL SELECT 'dim_patients', count(DISTINCT patient_id), 25 FROM appointments
UNION ALL SELECT 'dim_clinics', count(*), 11 FROM clinics
UNION ALL SELECT 'dim_treatments', count(*), 6 FROM treatments
UNION ALL SELECT 'agg_monthly_funnel', count(*), 16 FROM ({{monthly_funnel}})
UNION ALL SELECT 'agg_cohort_retention', count(*), 6 FROM ({{cohort_retention}})

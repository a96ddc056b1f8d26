WITH sizes (table_name, n_rows) AS (
    SELECT 'appointments_raw', count(*) FROM appointments_raw
    UNION ALL SELECT 'appointments', count(*) FROM appointments
    UNION ALL SELECT 'clinics', count(*) FROM clinics
    UNION ALL SELECT 'treatments', count(*) FROM treatments
    UNION ALL SELECT 'channels', count(*) FROM channels
    UNION ALL SELECT 'choice_weights', count(*) FROM choice_weights
    UNION ALL SELECT 'patients', count(*) FROM patients
    UNION ALL SELECT 'visits', count(*) FROM visits
    UNION ALL SELECT 'care_plans', count(*) FROM care_plans
    UNION ALL SELECT 'campaigns', count(*) FROM campaigns
    UNION ALL SELECT 'marketing_funnel', count(*) FROM marketing_funnel
    UNION ALL SELECT 'export_files', count(*) FROM export_files
)
SELECT table_name, n_rows, count(*)::INT AS n_columns
FROM sizes JOIN information_schema.columns USING (table_name)
GROUP BY ALL

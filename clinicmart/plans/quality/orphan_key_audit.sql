WITH relations (relation, dimension) AS (
    VALUES ('appointments.clinic_id', 'clinics'), ('appointments.treatment_id', 'treatments'),
           ('visits.patient_id', 'patients'), ('visits.clinic_id', 'clinics'), ('visits.treatment_id', 'treatments'),
           ('patients.clinic_id', 'clinics'), ('marketing_funnel.channel', 'channels')
), uses (relation, id) AS (
    SELECT 'appointments.clinic_id', clinic_id FROM appointments
    UNION ALL SELECT 'appointments.treatment_id', treatment_id FROM appointments
    UNION ALL SELECT 'visits.patient_id', patient_id FROM visits
    UNION ALL SELECT 'visits.clinic_id', clinic_id FROM visits
    UNION ALL SELECT 'visits.treatment_id', treatment_id FROM visits
    UNION ALL SELECT 'patients.clinic_id', clinic_id FROM patients
    UNION ALL SELECT 'marketing_funnel.channel', channel FROM marketing_funnel
), entries (dimension, id) AS (
    SELECT 'clinics', clinic_id FROM clinics
    UNION ALL SELECT 'treatments', treatment_id FROM treatments
    UNION ALL SELECT 'patients', patient_id FROM patients
    UNION ALL SELECT 'channels', channel FROM channels
), known AS (
    SELECT relation, id FROM relations JOIN entries USING (dimension)
), orphans AS (
    SELECT * FROM uses ANTI JOIN known USING (relation, id) WHERE id IS NOT NULL
), unused AS (
    SELECT * FROM known ANTI JOIN uses USING (relation, id)
)
SELECT relation,
       (SELECT count(*) FROM uses WHERE relation = r.relation) AS total_rows,
       (SELECT count(*) FROM uses WHERE relation = r.relation AND id IS NULL) AS null_rows,
       (SELECT count(*) FROM orphans WHERE relation = r.relation) AS orphan_rows,
       (SELECT count(DISTINCT id) FROM orphans WHERE relation = r.relation) AS orphan_keys,
       (SELECT count(*) FROM unused WHERE relation = r.relation) AS unused_keys
FROM relations r

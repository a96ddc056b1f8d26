SELECT 'visits_per_clinic' AS breakdown, clinic_id AS label, count(*) AS n_rows,
       row_number() OVER (ORDER BY clinic_id) AS sort_pos
FROM visits
WHERE clinic_id IS NOT NULL
GROUP BY clinic_id
UNION ALL
SELECT 'patients_per_channel', acquisition_channel, count(*),
       row_number() OVER (ORDER BY count(*) DESC, acquisition_channel)
FROM patients
WHERE acquisition_channel IS NOT NULL
GROUP BY acquisition_channel

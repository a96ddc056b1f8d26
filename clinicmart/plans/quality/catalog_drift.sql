WITH copies AS (
    SELECT unnest(['clinic_name', 'clinic_tier', 'treatment_name', 'treatment_category']) AS attribute,
           unnest([clinic_id, clinic_id, treatment_id, treatment_id]) AS catalog_id,
           unnest([a.clinic_name, clinic_tier, a.treatment_name, treatment_category]) AS recorded,
           unnest([c.clinic_name, tier, t.treatment_name, category]) AS listed,
           unnest([c.clinic_id, c.clinic_id, t.treatment_id, t.treatment_id]) IS NOT NULL AS in_catalogue,
           loaded_on
    FROM appointments a LEFT JOIN clinics c USING (clinic_id) LEFT JOIN treatments t USING (treatment_id)
)
SELECT attribute, catalog_id, recorded, listed, count(*) AS n_rows,
       min(loaded_on) AS first_loaded_on, max(loaded_on) AS last_loaded_on
FROM copies
WHERE in_catalogue AND recorded IS DISTINCT FROM listed
GROUP BY ALL

SELECT appointment_id, row_ord, patient_id, clinic_id, appointment_day, no_show,
       CASE WHEN NOT isnan(revenue_usd) THEN revenue_usd END AS revenue_usd,
       loaded_on,
       count(*) OVER appointment AS versions,
       min(loaded_on) OVER appointment AS first_loaded_on
FROM appointments
WHERE appointment_id IS NOT NULL
WINDOW appointment AS (PARTITION BY appointment_id)
QUALIFY row_ord = max(row_ord) OVER appointment

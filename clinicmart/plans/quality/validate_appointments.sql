WITH checked AS (
    SELECT row_ord,
           patient_id IS NULL AS missing_patient,
           appointment_id IS NULL AS missing_id,
           appointment_day IS NULL AS missing_day,
           coalesce(no_show, '') NOT IN ('Yes', 'No') AS bad_no_show,
           age < 0 OR age > 120 AS bad_age,
           scheduled_day::DATE > appointment_day::DATE AS booked_after,
           revenue_usd IS NULL OR isnan(revenue_usd) OR revenue_usd < 0 AS bad_revenue,
           no_show = 'Yes' AND revenue_usd > 0 AND NOT isnan(revenue_usd) AS paid_no_show,
           (satisfaction_score < 1 OR satisfaction_score > 5) AND NOT isnan(satisfaction_score) AS bad_score,
           booking_lead_days < 0 OR booking_lead_days > 9999 AS bad_lead,
           appointment_id IS NOT NULL AND row_number() OVER (PARTITION BY appointment_id ORDER BY row_ord) > 1
               AS repeated_id
    FROM appointments
)
SELECT row_ord, rule
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (row_ord)) INTO NAME rule VALUE broken)
WHERE broken

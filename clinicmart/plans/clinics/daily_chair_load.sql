WITH current_rows AS (
    SELECT * FROM appointments
    WHERE appointment_id IS NOT NULL
    QUALIFY row_ord = max(row_ord) OVER (PARTITION BY appointment_id)
), slots AS (
    SELECT clinic_id, appointment_day::DATE AS appt_date, capacity_chairs, duration_min,
           appointment_day AS starts, appointment_day + to_minutes(duration_min) AS ends
    FROM current_rows JOIN treatments USING (treatment_id) JOIN clinics USING (clinic_id)
    WHERE duration_min > 0 AND appointment_day::TIME <> TIME '00:00:00'
), loads AS (
    SELECT *,
           (SELECT count(*) FROM slots o
            WHERE o.clinic_id = s.clinic_id AND o.appt_date = s.appt_date
              AND o.starts <= s.starts AND s.starts < o.ends) AS in_use
    FROM slots s
)
SELECT clinic_id, appt_date, count(*) AS appointments, sum(duration_min)::BIGINT AS booked_minutes,
       max(in_use) AS peak_chairs, first(starts ORDER BY in_use DESC, starts) AS peak_at,
       max(in_use) > capacity_chairs AS over_capacity
FROM loads
GROUP BY clinic_id, appt_date, capacity_chairs

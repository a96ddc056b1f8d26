SELECT row_ord, patient_id, appointment_id, gender, scheduled_day, appointment_day,
       CASE WHEN age < 0 THEN 0 ELSE age END AS age,
       scholarship, chronic_condition, known_allergy, mobility_level, reminder_sent, booking_note,
       clinic_id, clinic_tier, treatment_id, treatment_name, treatment_category,
       CASE WHEN NOT isnan(revenue_usd) THEN revenue_usd ELSE 0 END AS revenue_usd,
       acquisition_channel,
       (is_first_visit IS TRUE)::INT AS is_first_visit,
       CASE WHEN NOT isnan(satisfaction_score) THEN satisfaction_score END AS satisfaction_score,
       coalesce(booking_lead_days, 0) AS booking_lead_days,
       loaded_on,
       (no_show IS NOT DISTINCT FROM 'Yes')::INT AS no_show,
       appointment_day::DATE AS appt_date,
       year(appointment_day)::INT AS appt_year,
       month(appointment_day)::INT AS appt_month_num,
       strftime(appointment_day, '%b') AS appt_month_name,
       'Q' || quarter(appointment_day) AS appt_quarter,
       strftime(appointment_day, '%Y-%m') AS appt_yearmonth,
       week(appointment_day)::INT AS appt_week,
       dayname(appointment_day) AS appt_dayofweek,
       CASE WHEN coalesce(booking_lead_days, 0) = 0 THEN 'Same day'
            WHEN booking_lead_days BETWEEN 1 AND 7 THEN '1–7 days'
            WHEN booking_lead_days BETWEEN 8 AND 30 THEN '8–30 days'
            WHEN booking_lead_days BETWEEN 31 AND 9999 THEN '30+ days'
            ELSE 'nan' END AS lead_time_bucket,
       CASE WHEN age BETWEEN 18 AND 29 THEN '18–29'
            WHEN age BETWEEN 30 AND 44 THEN '30–44'
            WHEN age BETWEEN 45 AND 59 THEN '45–59'
            WHEN age BETWEEN 60 AND 120 THEN '60+'
            ELSE 'nan' END AS age_band,
       monthly_rent_usd
FROM appointments LEFT JOIN clinics USING (clinic_id)

SELECT yearmonth,
       year(min(appointment_day))::INT AS year,
       month(min(appointment_day))::INT AS month_num,
       strftime(min(appointment_day), '%b') AS month_name,
       'Q' || quarter(min(appointment_day)) AS quarter,
       clinic_id, clinic_tier, acquisition_channel,
       count(appointment_id) AS total_leads,
       count(*) FILTER (is_first_visit) AS new_patients,
       count(*) FILTER (came) AS attended,
       count(*) FILTER (NOT came) AS no_shows,
       sum(amount)::DOUBLE AS total_revenue,
       round_even((sum(amount) FILTER (amount > 0))::DOUBLE / count(*) FILTER (amount > 0) * 100, 0) / 100
           AS avg_revenue,
       round_even(attended / nullif(total_leads, 0) * 100 * 10, 0) / 10 AS show_up_rate_pct,
       round_even(new_patients / nullif(total_leads, 0) * 100 * 10, 0) / 10 AS new_patient_rate_pct
FROM ({{log_with_amounts}})
WHERE yearmonth IS NOT NULL AND clinic_id IS NOT NULL AND clinic_tier IS NOT NULL AND acquisition_channel IS NOT NULL
GROUP BY yearmonth, clinic_id, clinic_tier, acquisition_channel

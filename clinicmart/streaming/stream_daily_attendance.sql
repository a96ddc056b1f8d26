SELECT clinic_id, appointment_day::DATE AS appt_date, count(*) AS appointments,
       count(*) FILTER (NOT came) AS no_shows, count(*) FILTER (is_first_visit) AS new_patients,
       sum(amount)::DOUBLE AS revenue, avg(came::INT) AS show_up_rate
FROM ({{log_with_amounts}})
WHERE clinic_id IS NOT NULL AND appointment_day IS NOT NULL
GROUP BY ALL

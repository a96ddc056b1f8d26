SELECT column_name,
       count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x)::DOUBLE AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x)::DOUBLE AS max_value
FROM appointments_raw UNPIVOT INCLUDE NULLS (x FOR column_name IN (
    patient_id, appointment_id, age, scholarship, chronic_condition, known_allergy, mobility_level, reminder_sent
))
GROUP BY column_name

SELECT row_ord, age AS recorded_age, CASE WHEN age < 0 THEN 0 ELSE age END AS age FROM appointments

SELECT *, (SELECT max(appointment_day) FROM appointments) AS as_of FROM ({{activity_span}})

SELECT * EXCLUDE (clinic_name, first_name, last_name, email, neighbourhood) FROM ({{csv_sink}})

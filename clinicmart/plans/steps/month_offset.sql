SELECT row_ord, yearmonth, date_diff('month', appointment_day::DATE, loaded_on)::INT AS months_to_load
FROM ({{log_with_amounts}})

SELECT row_ord, scheduled_at AS scheduled_day, appointment_at AS appointment_day FROM ({{raw_log_with_times}})

SELECT row_ord,
       coalesce(abs(floor(epoch(appointment_at - scheduled_at) / 86400)), 0)::INT AS booking_lead_days,
       coalesce(abs(appointment_at::DATE - scheduled_at::DATE), 0)::INT AS calendar_lead_days
FROM ({{raw_log_with_times}})

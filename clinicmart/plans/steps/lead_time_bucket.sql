SELECT row_ord, lead_time_bucket FROM ({{fact_appointments}})

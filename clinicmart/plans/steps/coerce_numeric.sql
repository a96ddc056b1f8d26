SELECT row_ord, revenue_usd, satisfaction_score, booking_lead_days FROM ({{fact_appointments}})

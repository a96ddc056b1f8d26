SELECT row_ord, patient_id, clinic_id, appt_date, appt_yearmonth, no_show, is_first_visit, revenue_usd, monthly_rent_usd
FROM ({{fact_appointments}})

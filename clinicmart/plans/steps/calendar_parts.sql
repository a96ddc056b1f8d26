SELECT DISTINCT appt_date AS date, appt_year AS year, appt_month_num AS month_num, appt_month_name AS month_name,
       appt_quarter AS quarter, appt_yearmonth AS yearmonth, appt_week AS week, appt_dayofweek AS dayofweek
FROM ({{fact_appointments}})
WHERE appt_date IS NOT NULL

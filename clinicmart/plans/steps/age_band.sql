SELECT row_ord, age_band FROM ({{fact_appointments}})

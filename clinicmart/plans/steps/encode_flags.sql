SELECT row_ord, no_show, is_first_visit FROM ({{fact_appointments}})

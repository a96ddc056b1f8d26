SELECT row_ord,
       min(yearmonth) FILTER (is_first_visit AND patient_id IS NOT NULL) OVER (PARTITION BY patient_id) AS cohort_month
FROM ({{log_with_amounts}})

SELECT cohort_month_str AS cohort, activity_month_str AS month, active_patients, cohort_size FROM ({{cohort_retention}})

WITH fact AS ({{fact_appointments}})
SELECT coalesce(lead_time_bucket, 'ALL') AS lead_time_bucket,
       coalesce(age_band, 'ALL') AS age_band,
       count(*) AS appointments,
       count(DISTINCT patient_id) AS patients,
       sum(no_show)::BIGINT AS no_shows,
       avg(no_show) AS no_show_rate,
       avg(no_show) / (SELECT nullif(avg(no_show), 0) FROM fact) AS relative_risk
FROM fact
GROUP BY CUBE (lead_time_bucket, age_band)

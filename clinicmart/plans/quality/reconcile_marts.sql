WITH coverage AS (
    SELECT *,
           unnest(['fact_appointments', 'dim_patients', 'agg_monthly_funnel']) AS mart,
           unnest([true, patient_id IS NOT NULL,
                   (yearmonth || clinic_id || clinic_tier || acquisition_channel) IS NOT NULL]) AS covered
    FROM ({{log_with_amounts}})
)
SELECT mart,
       count(appointment_id) FILTER (covered) AS appointments,
       count(*) FILTER (covered AND came) AS attended,
       sum(if(covered, amount, 0))::DOUBLE AS revenue,
       count(*) FILTER (NOT covered) AS left_out_rows,
       sum(if(covered, 0, amount))::DOUBLE AS left_out_revenue
FROM coverage
GROUP BY mart

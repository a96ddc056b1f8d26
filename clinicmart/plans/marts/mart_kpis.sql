WITH segments AS ({{rfm_segments}}), funnel AS ({{monthly_funnel}})
SELECT avg(came::INT) AS show_up_rate,
       coalesce(sum(amount) FILTER (came), 0)::DOUBLE AS attended_revenue,
       avg(amount) FILTER (came) AS avg_revenue_per_visit,
       avg((is_first_visit IS TRUE)::INT) AS new_patient_mix,
       (SELECT count(*) FROM segments WHERE ltv_tier = 'Champion') AS champions,
       (SELECT avg((ltv_tier IS NOT DISTINCT FROM 'Champion')::INT) FROM segments) AS champion_share,
       (SELECT min(yearmonth) FROM funnel) AS first_month,
       (SELECT max(yearmonth) FROM funnel) AS last_month
FROM ({{log_with_amounts}})

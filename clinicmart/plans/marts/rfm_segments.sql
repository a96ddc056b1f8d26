WITH metrics AS (
    SELECT patient_id,
           floor(epoch((SELECT max(appointment_day) FROM appointments) - max(appointment_day)) / 86400)::INT
               AS recency_days,
           count(*) FILTER (came) AS frequency,
           sum(amount)::DOUBLE AS monetary
    FROM ({{log_with_amounts}})
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id
), ranks AS (
    SELECT *,
           row_number() OVER (ORDER BY recency_days NULLS LAST, patient_id) AS r,
           row_number() OVER (ORDER BY frequency, patient_id) AS f,
           row_number() OVER (ORDER BY monetary, patient_id) AS m,
           count(recency_days) OVER () AS dated,
           count(*) OVER () AS n
    FROM metrics
), scores AS (
    SELECT patient_id, recency_days, frequency, monetary,
           CASE WHEN recency_days IS NOT NULL
                THEN 5 - if(dated = 1, 3, greatest(1, ceil(4 * (r - 1) / (dated - 1)))) END::INT AS r_score,
           if(n = 1, 3, greatest(1, ceil(4 * (f - 1) / (n - 1))))::INT AS f_score,
           if(n = 1, 3, greatest(1, ceil(4 * (m - 1) / (n - 1))))::INT AS m_score
    FROM ranks
)
SELECT *,
       r_score + f_score + m_score AS rfm_score,
       CASE WHEN rfm_score >= 10 THEN 'Champion' WHEN rfm_score >= 7 THEN 'Loyalist'
            WHEN rfm_score >= 5 THEN 'At-Risk' WHEN rfm_score < 5 THEN 'Lost' END AS ltv_tier
FROM scores

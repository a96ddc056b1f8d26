WITH dated AS (
    SELECT * FROM appointments WHERE appointment_day IS NOT NULL
), earlier AS (
    WITH appointments AS (SELECT * FROM dated WHERE appointment_day < DATE '2024-01-01')
    SELECT * FROM ({{rfm_segments}})
), overall AS (
    WITH appointments AS (SELECT * FROM dated)
    SELECT * FROM ({{rfm_segments}})
), spent AS (
    SELECT patient_id, sum(amount) AS amount
    FROM ({{log_with_amounts}})
    WHERE appointment_day >= DATE '2024-01-01'
    GROUP BY patient_id
)
SELECT coalesce(earlier.ltv_tier, 'New') AS from_tier, overall.ltv_tier AS to_tier, count(*) AS patients,
       count(*) / sum(count(*)) OVER (PARTITION BY earlier.ltv_tier) AS share_of_from,
       coalesce(sum(amount), 0)::DOUBLE AS revenue_since
FROM overall LEFT JOIN earlier USING (patient_id) LEFT JOIN spent USING (patient_id)
GROUP BY earlier.ltv_tier, overall.ltv_tier

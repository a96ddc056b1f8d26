WITH log AS ({{log_with_amounts}}), regulars AS (
    SELECT clinic_id, patient_id
    FROM log
    WHERE came AND patient_id IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT appointment_day::DATE) > 1
)
SELECT clinic_id, tier,
       count(DISTINCT patient_id) FILTER (came) AS patients,
       (SELECT count(*) FROM regulars WHERE clinic_id = clinics.clinic_id) AS repeat_patients,
       avg(came::INT) AS show_up_rate,
       sum(sum(came::INT)) OVER (PARTITION BY tier) / sum(count(*)) OVER (PARTITION BY tier) AS tier_show_up_rate,
       median(revenue_usd) FILTER (came AND amount > 0) AS median_bill,
       sum(amount)::DOUBLE AS revenue,
       rank() OVER (PARTITION BY tier ORDER BY sum(amount) DESC)::INT AS tier_rank
FROM clinics JOIN log USING (clinic_id)
GROUP BY clinic_id, tier

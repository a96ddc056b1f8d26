SELECT patient_id, avg(amount) FILTER (amount > 0) AS avg_spend
FROM ({{log_with_amounts}})
WHERE patient_id IS NOT NULL
GROUP BY patient_id

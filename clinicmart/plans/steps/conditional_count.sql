SELECT patient_id, count(*) FILTER (came) AS attended, count(*) FILTER (NOT came) AS no_shows
FROM ({{log_with_amounts}})
WHERE patient_id IS NOT NULL
GROUP BY patient_id

SELECT patient_id, total::DOUBLE AS revenue,
       row_number() OVER ranking AS revenue_rank,
       (sum(total) OVER ranking)::DOUBLE AS cumulative_revenue,
       (sum(total) OVER ranking)::DOUBLE / nullif(sum(total) OVER (), 0) AS cumulative_share
FROM (SELECT patient_id, sum(amount) AS total FROM ({{distinct_visits}}) WHERE patient_id IS NOT NULL GROUP BY ALL)
WINDOW ranking AS (ORDER BY total DESC, patient_id)

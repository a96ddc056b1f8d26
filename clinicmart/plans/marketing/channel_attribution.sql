WITH touches AS (
    SELECT patient_id, row_ord, acquisition_channel, amount,
           row_number() OVER journey AS k, first(acquisition_channel) OVER journey AS first_channel
    FROM ({{log_with_amounts}})
    WHERE patient_id IS NOT NULL AND acquisition_channel IS NOT NULL
    WINDOW journey AS (PARTITION BY patient_id ORDER BY row_ord)
), shares AS (
    SELECT credited,
           amount / k * sum((acquisition_channel = credited)::INT) OVER (PARTITION BY patient_id, credited ORDER BY k)
               AS credit
    FROM touches JOIN (SELECT DISTINCT patient_id, acquisition_channel AS credited FROM touches) USING (patient_id)
)
SELECT acquisition_channel,
       count(*) AS touches,
       (SELECT coalesce(sum(amount), 0) FROM touches WHERE first_channel = t.acquisition_channel)::DOUBLE
           AS first_touch_revenue,
       sum(amount)::DOUBLE AS last_touch_revenue,
       (SELECT sum(credit) FROM shares WHERE credited = t.acquisition_channel)::DOUBLE AS linear_revenue
FROM touches t
GROUP BY acquisition_channel

WITH moves AS (
    SELECT patient_id, lag(category) OVER journey AS from_category, category AS to_category,
           visit_date - lag(visit_date) OVER journey AS gap
    FROM ({{distinct_visits}}) JOIN treatments USING (treatment_id)
    WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL
    WINDOW journey AS (PARTITION BY patient_id ORDER BY visit_date, visit_id)
)
SELECT from_category, to_category, count(*) AS steps, count(DISTINCT patient_id) AS patients,
       count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS share,
       avg(gap) AS avg_gap_days, median(gap) AS median_gap_days
FROM moves
WHERE from_category IS NOT NULL
GROUP BY from_category, to_category

SELECT category,
       list(treatment_id ORDER BY catalog_pos, treatment_id) AS treatment_ids,
       list(given ORDER BY catalog_pos, treatment_id) AS visit_counts
FROM (
    SELECT *, (SELECT count(DISTINCT visit_id) FROM visits WHERE treatment_id = t.treatment_id) AS given
    FROM treatments t
)
GROUP BY category

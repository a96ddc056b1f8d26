WITH numbered AS (
    SELECT row_ord, patient_id, (no_show IS NOT DISTINCT FROM 'Yes')::INT AS missed,
           row_number() OVER (PARTITION BY patient_id ORDER BY row_ord) AS visit_no
    FROM appointments_raw
)
SELECT row_ord, patient_id, visit_no, visit_no = 1 AS is_first_visit,
       (sum(missed) OVER so_far - missed)::BIGINT AS prior_no_shows,
       visit_no - max(if(missed = 0, visit_no, 0)) OVER so_far AS no_show_streak
FROM numbered
WINDOW so_far AS (PARTITION BY patient_id ORDER BY row_ord)

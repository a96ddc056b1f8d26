SELECT visit_id, seq, printf('V%06d', seq) AS visit_key, patient_key
FROM (
    SELECT visit_id, patient_key, row_number() OVER (ORDER BY p.seq NULLS LAST, visit_date NULLS LAST, visit_id) AS seq
    FROM ({{distinct_visits}}) LEFT JOIN ({{patient_sequential_keys}}) p USING (patient_id)
)

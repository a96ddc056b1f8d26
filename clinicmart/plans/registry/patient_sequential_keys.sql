SELECT *, printf('P%05d', seq) AS patient_key
FROM (SELECT patient_id, row_number() OVER (ORDER BY first_visit_date NULLS LAST, patient_id) AS seq FROM patients)

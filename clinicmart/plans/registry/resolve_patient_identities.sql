WITH RECURSIVE cleaned AS (
    SELECT patient_id, age, clinic_id, lower(trim(email, ' ')) AS email,
           nullif(lower(trim(first_name, ' ')), '') AS first_name,
           nullif(lower(trim(last_name, ' ')), '') AS last_name
    FROM patients
), links (one, other) AS (
    SELECT a.patient_id, b.patient_id FROM cleaned a JOIN cleaned b USING (email) WHERE contains(email, '@')
    UNION
    SELECT a.patient_id, b.patient_id FROM cleaned a JOIN cleaned b USING (first_name, last_name, age, clinic_id)
), reach (patient_id, reached) AS (
    SELECT patient_id, patient_id FROM patients
    UNION
    SELECT patient_id, other FROM reach JOIN links ON one = reached
)
SELECT reach.patient_id, min(reached) AS person_id, count(*) AS registrations,
       min(first_visit_date) AS person_first_visit
FROM reach JOIN patients ON patients.patient_id = reached
GROUP BY reach.patient_id

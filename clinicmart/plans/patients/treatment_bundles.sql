WITH RECURSIVE taken AS (
    SELECT *, count(*) OVER (PARTITION BY treatment_id) AS takers, count(DISTINCT patient_id) OVER () AS baskets
    FROM (SELECT DISTINCT patient_id, treatment_id FROM visits)
    WHERE patient_id IS NOT NULL AND treatment_id IS NOT NULL
), holdings AS (
    SELECT patient_id, [treatment_id] AS members, takers, baskets, takers / baskets AS expected FROM taken
    UNION ALL
    SELECT patient_id, list_append(members, treatment_id),
           count(*) OVER (PARTITION BY members, treatment_id) AS holders,
           t.baskets, expected * t.takers / t.baskets
    FROM holdings JOIN taken t USING (patient_id)
    WHERE treatment_id > members[-1]
    QUALIFY holders >= 5 AND holders * 200 >= t.baskets
)
SELECT DISTINCT array_to_string(members, '+') AS bundle, len(members)::INT AS bundle_size, takers AS patients,
       takers / baskets AS support, takers / baskets / expected AS lift
FROM holdings
WHERE len(members) > 1

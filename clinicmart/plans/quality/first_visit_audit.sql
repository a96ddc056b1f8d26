WITH flags AS (
    SELECT patient_id,
           count(*) FILTER (is_first_visit) AS flagged_rows,
           min(row_ord) FILTER (is_first_visit) AS first_flagged_row,
           first(row_ord ORDER BY appointment_day NULLS LAST, row_ord) AS earliest_row
    FROM appointments
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id
)
SELECT patient_id,
       CASE flagged_rows WHEN 0 THEN 'none_flagged' WHEN 1 THEN 'not_earliest' ELSE 'several_flagged' END AS issue,
       flagged_rows, first_flagged_row, earliest_row
FROM flags
WHERE flagged_rows <> 1 OR first_flagged_row <> earliest_row

SELECT dimension, label,
       count(*) AS n_rows,
       count(*) / (SELECT count(*) FROM appointments) * 100 AS share_pct,
       row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, label) AS sort_pos
FROM (
    SELECT 'treatment_category' AS dimension, treatment_category AS label FROM appointments
    UNION ALL SELECT 'acquisition_channel', acquisition_channel FROM appointments
)
WHERE label IS NOT NULL
GROUP BY dimension, label

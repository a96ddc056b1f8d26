SELECT dimension, label,
       count(*) AS n_rows,
       count(*) / (SELECT count(*) FROM appointments) * 100 AS share_pct,
       row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, label) AS sort_pos
FROM (UNPIVOT appointments ON no_show, gender, clinic_tier INTO NAME dimension VALUE label)
GROUP BY dimension, label

SELECT ltv_tier,
       count(*) AS patients,
       count(*) / (SELECT count(DISTINCT patient_id) FROM appointments) * 100 AS share_pct,
       row_number() OVER (ORDER BY count(*) DESC, ltv_tier) AS sort_pos
FROM ({{rfm_segments}})
WHERE ltv_tier IS NOT NULL
GROUP BY ltv_tier

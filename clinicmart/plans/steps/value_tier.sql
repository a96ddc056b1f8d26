SELECT rfm_score, ltv_tier, count(*) AS patients FROM ({{rfm_segments}}) GROUP BY ALL

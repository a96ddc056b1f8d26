SELECT * REPLACE (
    CASE WHEN NOT isnan(revenue_usd) THEN revenue_usd END AS revenue_usd,
    CASE WHEN NOT isnan(satisfaction_score) THEN satisfaction_score END AS satisfaction_score
)
FROM appointments

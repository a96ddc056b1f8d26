SELECT patient_id, round_even(attended / (attended + no_shows) * 100 * 10, 0) / 10 AS show_up_rate_pct
FROM ({{conditional_count}})

WITH rates AS (
    SELECT clinic_id, reminder_sent = 1 AS is_reminded, no_show,
           coalesce(avg(no_show) FILTER (reminder_sent = 0) OVER (PARTITION BY clinic_id, lead_time_bucket, age_band),
                    avg(no_show) FILTER (reminder_sent = 0) OVER (PARTITION BY lead_time_bucket, age_band)) AS usual
    FROM ({{fact_appointments}})
    WHERE clinic_id IS NOT NULL
)
SELECT clinic_id, count(*) FILTER (is_reminded) AS reminded, count(*) FILTER (is_reminded AND usual IS NULL) AS unmatched,
       avg(no_show) FILTER (is_reminded) AS no_show_rate,
       avg(coalesce(usual, no_show)) FILTER (is_reminded) AS expected_rate,
       coalesce(sum(usual - no_show) FILTER (is_reminded), 0) AS no_shows_avoided
FROM rates
GROUP BY clinic_id

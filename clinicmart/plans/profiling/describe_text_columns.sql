WITH counts AS (
    SELECT column_name, x, count(x) AS copies
    FROM appointments_raw UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        gender, scheduled_day, appointment_day, neighbourhood, booking_note, no_show
    ))
    GROUP BY column_name, x
)
SELECT column_name, sum(copies)::BIGINT AS n, count(x) AS n_distinct,
       first(x ORDER BY copies DESC, x) AS top_value, nullif(max(copies), 0) AS top_count
FROM counts
GROUP BY column_name

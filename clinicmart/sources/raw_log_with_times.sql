-- The raw log with its two times parsed; unreadable text is null.
SELECT *,
       CASE WHEN regexp_full_match(scheduled_day, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\dZ?)?')
            THEN try_cast(scheduled_day[:19] AS TIMESTAMP) END AS scheduled_at,
       CASE WHEN regexp_full_match(appointment_day, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\dZ?)?')
            THEN try_cast(appointment_day[:19] AS TIMESTAMP) END AS appointment_at
FROM appointments_raw

-- The business log with exact revenue (0 if missing) and the lenient reading of attendance.
SELECT *,
       coalesce(try_cast(revenue_usd AS DECIMAL(18, 2)), 0) AS amount,
       no_show IS DISTINCT FROM 'Yes' AS came,
       strftime(appointment_day, '%Y-%m') AS yearmonth
FROM appointments

WITH delays AS (
    SELECT yearmonth, amount,
           (loaded_on - appointment_day::DATE)::INT AS delay,
           loaded_on > date_trunc('month', appointment_day) + INTERVAL 1 MONTH AS after_close
    FROM ({{log_with_amounts}})
    WHERE appointment_day IS NOT NULL
)
SELECT yearmonth,
       count(*) AS n_rows,
       count(*) FILTER (delay > 1) AS late_rows,
       count(*) FILTER (after_close) AS after_close_rows,
       sum(if(after_close, amount, 0))::DOUBLE AS after_close_revenue,
       max(delay) AS max_delay_days,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay_days
FROM delays
GROUP BY yearmonth

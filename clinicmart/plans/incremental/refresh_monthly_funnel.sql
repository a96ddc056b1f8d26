WITH log AS ({{log_with_amounts}}), current_rows AS (
    SELECT *
    FROM (SELECT 'new' AS side, * FROM log UNION ALL SELECT 'old', * FROM log WHERE loaded_on < DATE '2024-07-01')
    WHERE appointment_id IS NOT NULL
    QUALIFY row_ord = max(row_ord) OVER (PARTITION BY side, appointment_id)
), cells AS (
    SELECT side, yearmonth, clinic_id, clinic_tier, acquisition_channel,
           {'leads': count(*), 'firsts': count(*) FILTER (is_first_visit),
            'came': count(*) FILTER (came), 'amount': sum(amount)} AS measures
    FROM current_rows
    WHERE (yearmonth || clinic_id || clinic_tier || acquisition_channel) IS NOT NULL
    GROUP BY ALL
)
SELECT yearmonth, clinic_id, clinic_tier, acquisition_channel,
       coalesce(n.measures.leads, 0) AS total_leads,
       coalesce(n.measures.firsts, 0) AS new_patients,
       coalesce(n.measures.came, 0) AS attended,
       coalesce(n.measures.amount, 0)::DOUBLE AS total_revenue,
       CASE WHEN o.side IS NULL THEN 'inserted' WHEN n.side IS NULL THEN 'deleted'
            WHEN o.measures = n.measures THEN 'unchanged' ELSE 'updated' END AS change_type
FROM (SELECT * FROM cells WHERE side = 'new') n
FULL JOIN (SELECT * FROM cells WHERE side = 'old') o USING (yearmonth, clinic_id, clinic_tier, acquisition_channel)

WITH log AS (
    SELECT * FROM ({{log_with_amounts}}) WHERE patient_id IS NOT NULL AND appointment_day IS NOT NULL
), kept AS (
    SELECT * FROM log WHERE came QUALIFY row_ord = min(row_ord) OVER (PARTITION BY patient_id, appointment_day)
)
SELECT missed.row_ord, missed.patient_id,
       kept.row_ord AS return_row_ord,
       (kept.appointment_day::DATE - missed.appointment_day::DATE)::INT AS days_to_return,
       kept.amount::DOUBLE AS return_revenue
FROM (SELECT * FROM log WHERE NOT came) missed
ASOF LEFT JOIN kept ON missed.patient_id = kept.patient_id AND missed.appointment_day < kept.appointment_day

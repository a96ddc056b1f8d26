WITH registry AS (
    SELECT count(*) AS n_patients FROM patients
), given AS (
    SELECT count(*) AS n_visits, coalesce(sum(try_cast(revenue_usd AS DECIMAL(18, 2))), 0)::DOUBLE AS total_revenue
    FROM visits
), reported AS (
    SELECT count(DISTINCT yearmonth) AS funnel_months,
           coalesce(sum(consultations), 0) / nullif(sum(leads), 0) AS lead_to_consult,
           coalesce(sum(new_patients), 0) / nullif(sum(consultations), 0) AS consult_to_patient
    FROM marketing_funnel
)
SELECT n_patients, n_visits, n_visits / nullif(n_patients, 0) AS visits_per_patient, total_revenue, reported.*
FROM registry POSITIONAL JOIN given POSITIONAL JOIN reported

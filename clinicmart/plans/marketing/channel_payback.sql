WITH grid AS (
    SELECT channel, strftime(DATE '2022-01-01' + to_months(unnest(range(36))), '%Y-%m') AS yearmonth FROM channels
), spend AS (
    SELECT channel, yearmonth, sum(ad_spend_usd) AS spent FROM ({{distinct_reports}}) GROUP BY ALL
), acquired AS (
    SELECT acquisition_channel AS channel, strftime(first_visit_date, '%Y-%m') AS yearmonth,
           count(DISTINCT p.patient_id) AS registered, sum(amount) AS earned
    FROM patients p
    LEFT JOIN ({{distinct_visits}}) v ON v.patient_id = p.patient_id AND visit_date - first_visit_date BETWEEN 0 AND 364
    GROUP BY ALL
)
SELECT channel, yearmonth,
       coalesce(spent, 0)::DOUBLE AS ad_spend_usd,
       coalesce(registered, 0) AS acquired_patients,
       coalesce(earned, 0)::DOUBLE AS first_year_revenue,
       ad_spend_usd / nullif(acquired_patients, 0) AS cost_per_patient,
       first_year_revenue / nullif(ad_spend_usd, 0) AS return_on_spend
FROM grid LEFT JOIN spend USING (channel, yearmonth) LEFT JOIN acquired USING (channel, yearmonth)

WITH active AS (
    SELECT DISTINCT clinic_id, patient_id, date_trunc('month', visit_date) AS month_start,
           date_trunc('month', min(visit_date) OVER (PARTITION BY clinic_id, patient_id)) AS first_month
    FROM visits
    WHERE patient_id IS NOT NULL AND clinic_id IS NOT NULL AND visit_date IS NOT NULL
), earlier AS (
    SELECT clinic_id, patient_id, month_start + INTERVAL 1 MONTH AS month_start, true AS came_before FROM active
)
SELECT clinic_id, strftime(month_start, '%Y-%m') AS yearmonth,
       count(first_month) AS active_patients,
       count(*) FILTER (first_month = month_start) AS new_patients,
       count(first_month) FILTER (came_before) AS retained,
       count(*) FILTER (first_month < month_start AND came_before IS NULL) AS reactivated,
       count(*) FILTER (first_month IS NULL) AS lapsed
FROM active FULL JOIN earlier USING (clinic_id, patient_id, month_start)
WHERE month_start <= (SELECT max(month_start) FROM active)
GROUP BY ALL

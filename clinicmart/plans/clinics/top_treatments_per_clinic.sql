WITH totals AS (
    SELECT clinic_id, year(visit_date) || '-Q' || quarter(visit_date) AS year_quarter, treatment_id,
           count(*) AS visits, sum(amount) AS total, avg(satisfaction) AS avg_satisfaction
    FROM ({{distinct_visits}})
    WHERE clinic_id IS NOT NULL AND treatment_id IS NOT NULL AND visit_date IS NOT NULL
    GROUP BY ALL
)
SELECT clinic_id, year_quarter,
       row_number() OVER (PARTITION BY clinic_id, year_quarter ORDER BY total DESC, treatment_id)::INT AS sort_pos,
       treatment_id, visits, total::DOUBLE AS revenue, avg_satisfaction,
       total::DOUBLE / nullif(sum(total) OVER (PARTITION BY clinic_id, year_quarter), 0) AS revenue_share
FROM totals
QUALIFY sort_pos <= 3

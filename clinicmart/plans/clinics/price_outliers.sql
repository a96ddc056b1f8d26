WITH billed AS (
    SELECT *, (amount * 100)::BIGINT AS cents, median((amount * 100)::BIGINT) OVER alike AS median_cents,
           count(*) OVER alike AS group_visits
    FROM ({{distinct_visits}})
    WHERE clinic_id IS NOT NULL AND treatment_id IS NOT NULL AND amount > 0
    WINDOW alike AS (PARTITION BY clinic_id, treatment_id)
)
SELECT visit_id, clinic_id, treatment_id, revenue_usd, median_cents / 100 AS median_usd, group_visits,
       if(cents < median_cents, 'low', 'high') AS direction
FROM billed
WHERE 4 * cents < 3 * median_cents OR 10 * cents > 13 * median_cents

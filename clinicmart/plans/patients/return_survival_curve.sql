WITH dates AS (
    SELECT acquisition_channel, list(DISTINCT visit_date ORDER BY visit_date) AS seen
    FROM patients JOIN visits USING (patient_id)
    WHERE visit_date <= DATE '2024-12-31' AND acquisition_channel IS NOT NULL
    GROUP BY patient_id, acquisition_channel
), waits AS (
    SELECT acquisition_channel, len(seen) > 1 AS came_back,
           (coalesce(seen[2], DATE '2024-12-31') - seen[1])::INT AS wait
    FROM dates
), steps AS (
    SELECT acquisition_channel, wait AS elapsed_days,
           (SELECT count(*) FROM waits WHERE acquisition_channel = w.acquisition_channel AND wait >= w.wait) AS at_risk,
           count(*) AS returned
    FROM waits w
    WHERE came_back
    GROUP BY acquisition_channel, wait
)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY acquisition_channel ORDER BY elapsed_days)
           AS not_yet_returned
FROM steps

WITH counts AS (
    SELECT column_name, label, lower(trim(label, ' ')) AS plain, count(*) AS n_rows
    FROM (
        UNPIVOT appointments ON gender, no_show, clinic_id, clinic_tier, treatment_category, acquisition_channel
        INTO NAME column_name VALUE label
    )
    GROUP BY ALL
), usual AS (
    SELECT column_name, plain, first(label ORDER BY n_rows DESC, label) AS usual_label, sum(n_rows) AS total
    FROM counts
    GROUP BY ALL
)
SELECT column_name, label, usual_label, n_rows, n_rows / total AS share
FROM counts JOIN usual USING (column_name, plain)
WHERE label <> usual_label

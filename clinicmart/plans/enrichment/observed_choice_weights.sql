WITH choices (kind, segment, item) AS (
    SELECT 'clinic', 'all', clinic_id FROM appointments
    UNION ALL
    SELECT 'treatment', age_segment, treatment_id FROM appointments JOIN ({{age_segment}}) USING (row_ord)
    UNION ALL
    SELECT 'channel', channel_segment, acquisition_channel FROM appointments JOIN ({{rule_segment}}) USING (row_ord)
)
SELECT row_number() OVER (ORDER BY kind, segment, item) AS weight_id, kind, segment, item, count(*) AS weight
FROM choices
WHERE item IS NOT NULL
GROUP BY kind, segment, item

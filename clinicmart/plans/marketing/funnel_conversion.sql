WITH totals AS (
    SELECT ['clinic_channel', 'clinic', 'channel', 'total'][grouping(clinic_id, channel) + 1] AS grain,
           coalesce(clinic_id, 'ALL') AS clinic_id,
           coalesce(channel, 'ALL') AS channel,
           coalesce(sum(leads), 0)::BIGINT AS leads,
           coalesce(sum(consultations), 0)::BIGINT AS consultations,
           coalesce(sum(new_patients), 0)::BIGINT AS new_patients,
           coalesce(sum(ad_spend_usd), 0)::DOUBLE AS ad_spend_usd
    FROM ({{distinct_reports}})
    WHERE clinic_id IS NOT NULL AND channel IS NOT NULL
    GROUP BY CUBE (clinic_id, channel)
    HAVING count(*) > 0
)
SELECT *,
       consultations / nullif(leads, 0) AS consult_rate,
       new_patients / nullif(consultations, 0) AS close_rate,
       ad_spend_usd / nullif(new_patients, 0) AS cost_per_new_patient
FROM totals

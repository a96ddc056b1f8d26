WITH grid AS (
    SELECT *, strftime(DATE '2022-01-01' + to_months(k), '%Y-%m') AS yearmonth
    FROM (
        SELECT *, unnest(range(36)) AS k
        FROM (SELECT clinic_id, unnest((SELECT list(channel) FROM channels)) AS channel FROM clinics)
    )
), cells AS (
    SELECT k, yearmonth, clinic_id, channel,
           count(r.channel) AS reports,
           coalesce(sum(leads), 0)::BIGINT AS leads,
           coalesce(sum(ad_spend_usd), 0)::DOUBLE AS ad_spend_usd
    FROM grid LEFT JOIN ({{distinct_reports}}) r USING (yearmonth, clinic_id, channel)
    GROUP BY ALL
)
SELECT * EXCLUDE (k),
       (k - max(k) FILTER (reports > 0) OVER (PARTITION BY clinic_id, channel ORDER BY k))::INT AS months_since_report
FROM cells

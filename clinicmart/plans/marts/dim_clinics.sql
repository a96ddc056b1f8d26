SELECT clinic_id, clinic_name, city, state, tier, monthly_rent_usd, capacity_chairs,
       opened AS opened_date,
       round((DATE '2025-01-01' - opened) / 365, 1) AS years_open,
       upper(tier[1]) || lower(tier[2:]) AS tier_label,
       row_number() OVER (ORDER BY CASE tier WHEN 'premium' THEN 0 WHEN 'standard' THEN 1 ELSE 2 END, clinic_id)
           AS sort_pos
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(opened_date, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\dZ?)?')
                THEN try_cast(opened_date[:19] AS TIMESTAMP)::DATE END AS opened
    FROM clinics
)

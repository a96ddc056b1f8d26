WITH points AS (
    SELECT channel, yearmonth[6:]::INT AS month_num,
           date_diff('month', DATE '2022-01-01', (yearmonth || '-01')::DATE) / 12 AS t,
           ln(sum(leads) / sum(base_leads)) AS y
    FROM ({{distinct_reports}}) JOIN campaigns USING (campaign_id) JOIN channels USING (channel)
    WHERE leads IS NOT NULL AND base_leads > 0 AND regexp_full_match(yearmonth, '202[234]-(0[1-9]|1[012])')
    GROUP BY channel, yearmonth
    HAVING sum(leads) > 0
), centred AS (
    SELECT channel, t - avg(t) OVER season AS dt, y - avg(y) OVER season AS dy
    FROM points
    WINDOW season AS (PARTITION BY channel, month_num)
), trends AS (
    SELECT channel, coalesce(sum(dt * dy) / nullif(sum(dt * dt), 0), 0) AS b FROM centred GROUP BY channel
), levels AS (
    SELECT channel, month_num, b, count(*)::INT AS n_months, exp(avg(y - b * t)) AS factor
    FROM points JOIN trends USING (channel)
    GROUP BY ALL
)
SELECT channel, month_num, n_months, factor / avg(factor) OVER (PARTITION BY channel) AS season_factor,
       exp(b) AS yearly_growth_factor
FROM levels

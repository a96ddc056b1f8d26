WITH cells AS (
    SELECT loaded_on, unnest(['clinic_id', 'treatment_id', 'acquisition_channel', 'gender', 'no_show']) AS column_name,
           unnest([clinic_id, treatment_id, acquisition_channel, gender, no_show]) AS value
    FROM appointments
), sides AS (
    SELECT loaded_on + later AS load_date, column_name, value, min(debut) AS debut,
           count(*) FILTER (later = 0) AS own, count(*) FILTER (later > 0) AS usual
    FROM (SELECT *, min(loaded_on) OVER (PARTITION BY column_name, value) AS debut FROM cells),
         (SELECT unnest([0, 7, 14, 21, 28]) AS later)
    GROUP BY ALL
), totalled AS (
    SELECT *, (sum(own) OVER line)::BIGINT AS n_rows, (sum(usual) OVER line)::BIGINT AS baseline_rows
    FROM sides
    WINDOW line AS (PARTITION BY load_date, column_name)
)
SELECT load_date, column_name, n_rows, baseline_rows, 4 * n_rows / nullif(baseline_rows, 0) AS volume_ratio,
       coalesce(sum(own) FILTER (value IS NULL), 0) / nullif(n_rows, 0) AS null_share,
       coalesce(sum(usual) FILTER (value IS NULL), 0) / nullif(baseline_rows, 0) AS baseline_null_share,
       count(value) FILTER (debut = load_date) AS new_values,
       sum(abs(own / nullif(n_rows, 0) - usual / nullif(baseline_rows, 0))) / 2 AS mix_shift
FROM totalled
WHERE load_date <= (SELECT max(loaded_on) FROM appointments)
GROUP BY load_date, column_name, n_rows, baseline_rows

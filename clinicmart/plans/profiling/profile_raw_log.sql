WITH layout AS (
    SELECT column_name, row_number() OVER ()::INT AS column_pos,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END
               AS data_type
    FROM (DESCRIBE SELECT * EXCLUDE (row_ord) FROM appointments_raw)
), counts AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM appointments_raw) ON COLUMNS(*) INTO NAME column_name VALUE non_missing
)
SELECT *, (SELECT count(*) FROM appointments_raw) - non_missing AS missing
FROM layout JOIN counts USING (column_name)

-- The profile of each column of the enclosing query's profiled rows.
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM profiled) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
), frequencies AS (SELECT column_name, cell, count(*) AS frequency FROM cells GROUP BY ALL),
filled AS (
    FROM (SELECT count(COLUMNS(*)) FROM profiled) UNPIVOT (filled_rows FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, (SELECT count(*) FROM profiled) AS total_rows,
    (SELECT count(*) FROM profiled) - filled_rows AS null_rows,
    count(cell) AS distinct_values, coalesce(max(frequency), 0) AS top_value_rows
FROM filled LEFT JOIN frequencies USING (column_name) GROUP BY column_name, filled_rows

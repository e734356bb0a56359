-- One row per flag of the enclosing query's faults.
SELECT check_name, failing_rows, total_rows, failing_rows = 0 AS passed
FROM (SELECT count(*) AS total_rows, count(nullif(COLUMNS('.*_.*'), false)) AS "\0" FROM faults)
UNPIVOT (failing_rows FOR check_name IN (COLUMNS(* EXCLUDE (total_rows))))

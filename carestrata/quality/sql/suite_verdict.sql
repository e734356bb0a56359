-- One row for all flags of the enclosing query's faults.
SELECT count(*) AS total_rows,
    count(*) FILTER (list_bool_or(flags)) AS failing_rows,
    (SELECT count(*) FROM $check_results)::INTEGER AS checks_run,
    (SELECT count(*) FROM $check_results WHERE NOT passed)::INTEGER AS checks_failed
FROM (SELECT list_value(*COLUMNS('.*_.*')) AS flags FROM faults)

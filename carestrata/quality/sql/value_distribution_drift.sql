WITH measured AS (
    SELECT loinc_code, value_unit, value_numeric,
        if(effective_datetime < '2024-01-01', 'baseline', strftime(effective_datetime, '%Y-%m')) AS period
    FROM $silver_observations
    WHERE loinc_code IS NOT NULL AND value_unit IS NOT NULL AND value_numeric IS NOT NULL AND effective_datetime IS NOT NULL
), deciles AS (
    SELECT loinc_code, value_unit, [ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (
        SELECT loinc_code, value_unit, list(value_numeric ORDER BY value_numeric) AS ordered
        FROM measured WHERE period = 'baseline' GROUP BY ALL
    )
), shares AS (
    SELECT loinc_code, value_unit, period, bucket, count(*) AS size,
        (count(*) FILTER (bucket = own_bucket) + 0.5::DOUBLE) / (count(*) + 5) AS part
    FROM (
        SELECT *, len([cut FOR cut IN cuts IF cut < value_numeric]) AS own_bucket, unnest(range(10)) AS bucket
        FROM measured JOIN deciles USING (loinc_code, value_unit)
    ) GROUP BY ALL
)
SELECT loinc_code, value_unit, m.period AS year_month, b.size AS baseline_count, m.size AS month_count,
    sum((m.part - b.part) * ln(m.part / b.part)) AS psi, psi > 0.2 AS drifted
FROM shares m JOIN shares b USING (loinc_code, value_unit, bucket)
WHERE b.period = 'baseline' AND m.period <> 'baseline'
GROUP BY loinc_code, value_unit, m.period, b.size, m.size

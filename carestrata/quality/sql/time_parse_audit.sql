WITH time_texts AS (
    SELECT 'effectiveDateTime' AS field, effectiveDateTime AS text FROM landed_observations
    UNION ALL SELECT 'period.start', period.start FROM landed_encounters
    UNION ALL SELECT 'period.end', period."end" FROM landed_encounters
), parsed AS (
    SELECT field, trim(text, ' ') AS text, instant IS NOT NULL AS readable
    FROM time_texts LEFT JOIN $parsed_instants USING (text)
    UNION ALL
    SELECT 'birthDate', trim(birthDate, ' '), _row_id IN (SELECT _row_id FROM $flat_patients WHERE birth_date IS NOT NULL)
    FROM landed_patients
)
SELECT field,
    CASE WHEN lower(coalesce(text, '')) IN ('', 'null') THEN 'missing'
        WHEN NOT readable THEN 'unreadable'
        WHEN length(text) = 4 THEN 'year' WHEN length(text) = 7 THEN 'month' WHEN length(text) = 10 THEN 'day'
        WHEN regexp_matches(text, '(Z|[+-]\d\d:\d\d)\z') THEN 'zoned' ELSE 'unzoned' END AS outcome,
    count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY field) AS share
FROM parsed GROUP BY field, outcome

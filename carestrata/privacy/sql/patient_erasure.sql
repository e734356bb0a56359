WITH earlier AS $lake_contents,
kept_patients AS MATERIALIZED (
    FROM landed_patients ANTI JOIN
    (WITH flat AS (SELECT *, patient_id AS id FROM $flat_patients) FROM $erased_rows) USING (_row_id)
), kept_observations AS MATERIALIZED (
    FROM landed_observations ANTI JOIN
    (WITH flat AS (SELECT *, observation_id AS id FROM $flat_observations) FROM $erased_rows) USING (_row_id)
), kept_encounters AS MATERIALIZED (
    FROM landed_encounters ANTI JOIN
    (WITH flat AS (SELECT *, encounter_id AS id FROM $flat_encounters) FROM $erased_rows) USING (_row_id)
), later AS (
    WITH landed_patients AS (FROM kept_patients), landed_observations AS (FROM kept_observations),
        landed_encounters AS (FROM kept_encounters)
    FROM $lake_contents
)
SELECT layer, table_name, sum(earlier.stored)::BIGINT AS rows_before,
    sum(earlier.stored - coalesce(later.stored, 0))::BIGINT AS rows_removed,
    count(*) FILTER (earlier.size <> later.size) AS rows_changed, sum(later.stored)::BIGINT AS rows_after
FROM earlier LEFT JOIN later USING (layer, table_name, mart_group)
GROUP BY layer, table_name

WITH resources AS (
    FROM (
        SELECT 'observations' AS table_name, id, [code] AS concepts, _ingest_timestamp, _row_id FROM landed_observations
        UNION ALL SELECT 'encounters', id, type, _ingest_timestamp, _row_id FROM landed_encounters
    )
    WHERE lower(trim(id, ' ')) NOT IN ('', 'null')
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY _ingest_timestamp DESC, _row_id DESC) = 1
), listed AS (
    SELECT table_name, id, unnest(concepts) AS concept, generate_subscripts(concepts, 1) AS concept_no FROM resources
), entries AS (
    SELECT table_name, id, concept_no, coding_no, entry.system AS code_system, entry.code, entry.display
    FROM (SELECT *, unnest(concept.coding) AS entry, generate_subscripts(concept.coding, 1) AS coding_no FROM listed)
    WHERE entry IS NOT NULL
)
SELECT table_name, id AS resource_id, (concept_no - 1)::INTEGER AS concept_position,
    (coding_no - 1)::INTEGER AS coding_position,
    CASE WHEN lower(trim(COLUMNS('code.*|display'), ' ')) NOT IN ('', 'null') THEN COLUMNS('code.*|display') END AS "\0"
FROM entries

WITH patients AS $current_landed_patients, entries AS (
    SELECT patient_id, 'identifier' AS kind, place, entry.system AS entry_system, entry.value AS entry_value,
        NULL::VARCHAR AS entry_use
    FROM (SELECT patient_id, unnest(identifier) AS entry, generate_subscripts(identifier, 1) AS place FROM patients)
    WHERE entry IS NOT NULL
    UNION ALL
    SELECT patient_id, 'telecom', place, entry.system, entry.value, entry.use
    FROM (SELECT patient_id, unnest(telecom) AS entry, generate_subscripts(telecom, 1) AS place FROM patients)
    WHERE entry IS NOT NULL
)
SELECT patient_id, kind, (place - 1)::INTEGER AS position,
    CASE WHEN lower(trim(COLUMNS('entry_.*'), ' ')) NOT IN ('', 'null') THEN COLUMNS('entry_.*') END AS "\0"
FROM entries

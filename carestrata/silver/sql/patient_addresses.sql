WITH entries AS (
    SELECT patient_id, place, entry.line AS lines, entry.city, entry.state, entry.postalCode AS postal_code, entry.country
    FROM (SELECT patient_id, unnest(address) AS entry, generate_subscripts(address, 1) AS place FROM $current_landed_patients)
    WHERE entry IS NOT NULL
)
SELECT patient_id, (place - 1)::INTEGER AS position,
    nullif(array_to_string([part FOR part IN lines IF lower(trim(part, ' ')) NOT IN ('', 'null')], ', '), '') AS street,
    CASE WHEN lower(trim(COLUMNS('city|state|postal_code|country'), ' ')) NOT IN ('', 'null')
        THEN COLUMNS('city|state|postal_code|country') END AS "\0",
    place = 1 AS is_primary
FROM entries

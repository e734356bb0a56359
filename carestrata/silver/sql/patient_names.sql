SELECT patient_id, (place - 1)::INTEGER AS position,
    CASE WHEN lower(trim(entry.use, ' ')) NOT IN ('', 'null') THEN entry.use END AS name_use,
    CASE WHEN lower(trim(entry.family, ' ')) NOT IN ('', 'null') THEN entry.family END AS family,
    nullif(array_to_string([part FOR part IN entry.given IF lower(trim(part, ' ')) NOT IN ('', 'null')], ' '), '') AS given_names
FROM (SELECT patient_id, unnest(name) AS entry, generate_subscripts(name, 1) AS place FROM $current_landed_patients)
WHERE entry IS NOT NULL

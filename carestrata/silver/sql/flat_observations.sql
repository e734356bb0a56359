WITH picked AS (
    SELECT id AS observation_id, status, code.coding[1].code AS loinc_code,
        code.coding[1].display AS observation_name, valueQuantity.unit AS value_unit,
        effectiveDateTime AS measured, subject.reference AS subject, valueQuantity.value AS _value,
        make_timestamp(epoch_us(_ingest_timestamp)) AS _ingest_timestamp, _row_id, _batch_id
    FROM landed_observations
), cleaned AS (
    SELECT CASE WHEN lower(trim(COLUMNS('^[a-z].*'), ' ')) NOT IN ('', 'null') THEN COLUMNS('^[a-z].*') END AS "\0",
        COLUMNS('^_')
    FROM picked
), time_texts AS (SELECT measured AS text FROM cleaned)
SELECT observation_id, status, loinc_code, observation_name,
    CASE WHEN isfinite(_value) THEN _value END AS value_numeric, value_unit,
    times.instant AS effective_datetime, _ingest_timestamp,
    nullif(regexp_extract(subject, '(?s)(?:^|/)Patient/([A-Za-z0-9.-]{1,64})(?:/_history/.*)?\z', 1), '') AS patient_id,
    _row_id, _batch_id
FROM cleaned LEFT JOIN $parsed_instants times ON times.text = measured

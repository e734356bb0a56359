WITH picked AS (
    SELECT id AS encounter_id, subject.reference AS subject, status, class.code AS class_code,
        class.display AS class_display, type[1].coding[1].code AS type_code,
        type[1].coding[1].display AS type_display, serviceProvider.reference AS provider,
        serviceProvider.display AS facility_name, period.start AS started, period."end" AS ended,
        make_timestamp(epoch_us(_ingest_timestamp)) AS _ingest_timestamp, _row_id
    FROM landed_encounters
), cleaned AS (
    SELECT CASE WHEN lower(trim(COLUMNS('^[a-z].*'), ' ')) NOT IN ('', 'null') THEN COLUMNS('^[a-z].*') END AS "\0",
        _ingest_timestamp, _row_id
    FROM picked
), time_texts AS (SELECT unnest([started, ended]) AS text FROM cleaned),
times AS $parsed_instants
SELECT encounter_id,
    nullif(regexp_extract(subject, '(?s)(?:^|/)Patient/([A-Za-z0-9.-]{1,64})(?:/_history/.*)?\z', 1), '') AS patient_id,
    status, class_code, class_display, type_code, type_display,
    nullif(regexp_extract(provider, '(?s)(?:^|/)Organization/([A-Za-z0-9.-]{1,64})(?:/_history/.*)?\z', 1), '') AS facility_id,
    facility_name, starts.instant AS admit_ts, ends.instant AS discharge_ts, _ingest_timestamp, _row_id
FROM cleaned
LEFT JOIN times starts ON starts.text = started
LEFT JOIN times ends ON ends.text = ended

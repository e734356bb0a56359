WITH picked AS (
    SELECT id AS patient_id, name[1].given[1] AS first_name, name[1].family AS last_name, gender,
        trim(birthDate, ' ') AS born, address[1].city AS city, address[1].state AS state,
        address[1].postalCode AS postal_code, address[1].country AS country, identifier[1].value AS mrn,
        make_timestamp(epoch_us(_ingest_timestamp)) AS _ingest_timestamp, _row_id
    FROM landed_patients
), cleaned AS (
    SELECT CASE WHEN lower(trim(COLUMNS('^[a-z].*'), ' ')) NOT IN ('', 'null') THEN COLUMNS('^[a-z].*') END AS "\0",
        _ingest_timestamp, _row_id
    FROM picked
)
SELECT patient_id, coalesce(first_name, last_name) AS display_name_fallback, first_name, last_name, gender,
    CASE WHEN regexp_full_match(born, '(?s)\d{4}(-\d\d(-\d\d(T.*)?)?)?') AND born >= '0001'
        THEN try_cast(left(born || '-01-01', 10) AS DATE) END AS birth_date,
    city, state, postal_code, country, mrn, _ingest_timestamp, _row_id
FROM cleaned

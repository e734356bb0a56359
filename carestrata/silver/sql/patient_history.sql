WITH loads AS (
    SELECT *, (first_name, last_name, gender, birth_date, city, state, postal_code, country, mrn) AS content
    FROM $flat_patients WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, _ingest_timestamp ORDER BY _row_id DESC) = 1
), openings AS (
    FROM loads
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY patient_id ORDER BY _ingest_timestamp)
)
SELECT * EXCLUDE (content, _ingest_timestamp, _row_id), (row_number() OVER timeline)::INTEGER AS version_no,
    _ingest_timestamp AS valid_from, lead(_ingest_timestamp) OVER timeline AS valid_to,
    valid_to IS NULL AS is_current
FROM openings
WINDOW timeline AS (PARTITION BY patient_id ORDER BY _ingest_timestamp)

WITH earlier AS (
    SELECT DISTINCT ON (encounter_id) * FROM $flat_encounters
    WHERE encounter_id IS NOT NULL AND _ingest_timestamp < '2024-12-01'
    ORDER BY _ingest_timestamp DESC, _row_id DESC
)
SELECT *, (
    SELECT count(*) FROM earlier e
    WHERE strftime(e.admit_ts, '%Y-%m') IS NOT DISTINCT FROM mart.year_month
        AND e.class_code IS NOT DISTINCT FROM mart.class_code
        AND e.facility_name IS NOT DISTINCT FROM mart.facility_name
) AS previous_encounter_count
FROM $gold_encounter_summary mart

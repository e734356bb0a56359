SELECT facility_id, census_date, count(*) FILTER (admit_ts::DATE = census_date) AS admissions,
    count(*) FILTER (discharge_ts::DATE = census_date) AS discharges,
    count(*) FILTER (admit_ts::DATE <= census_date AND (discharge_ts IS NULL OR discharge_ts::DATE > census_date)) AS census
FROM (
    SELECT *, unnest(range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS census_date
    FROM $silver_encounters
    WHERE class_code = 'IMP' AND facility_id IS NOT NULL AND admit_ts IS NOT NULL
        AND (status = 'finished' AND discharge_ts >= admit_ts OR status = 'in-progress' AND discharge_ts IS NULL)
) GROUP BY facility_id, census_date

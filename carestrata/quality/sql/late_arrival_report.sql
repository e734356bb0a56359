WITH delays AS (
    SELECT 'observations' AS table_name, id, effective_datetime AS happened, min(epoch_us(l._ingest_timestamp)) AS landed
    FROM $silver_observations JOIN landed_observations l ON id = observation_id GROUP BY ALL
    UNION ALL
    SELECT 'encounters', id, admit_ts, min(epoch_us(l._ingest_timestamp))
    FROM $silver_encounters JOIN landed_encounters l ON id = encounter_id GROUP BY ALL
)
SELECT table_name, strftime(happened, '%Y-%m') AS year_month, count(*) AS record_count,
    count(*) FILTER (delay < 0) AS early_count, count(*) FILTER (delay > 7) AS over_7_days,
    count(*) FILTER (delay > 30) AS over_30_days, max(delay) AS max_delay_days
FROM (SELECT *, (landed - epoch_us(happened)) / 86400e6 AS delay FROM delays WHERE happened IS NOT NULL)
GROUP BY ALL

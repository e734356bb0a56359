WITH steps AS (
    SELECT lag(status) OVER landing AS from_status, status AS to_status,
        (epoch_us(_ingest_timestamp) - epoch_us(lag(_ingest_timestamp) OVER landing)) / 3600e6 AS hours
    FROM $flat_observations WHERE observation_id IS NOT NULL
    WINDOW landing AS (PARTITION BY observation_id ORDER BY _ingest_timestamp, _row_id)
)
SELECT from_status, to_status, count(*) AS transition_count, avg(hours) AS avg_hours,
    (from_status IN ('final', 'amended', 'corrected') AND to_status IN ('registered', 'preliminary'))
        IS TRUE AS is_regression
FROM steps WHERE hours IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status

SELECT facility_id, strftime(discharge_ts, '%Y-%m') AS year_month, count(*) AS index_stays,
    count(*) FILTER (readmitted) AS readmitted_stays, avg(readmitted::INTEGER) AS readmission_rate
FROM $index_stays GROUP BY ALL

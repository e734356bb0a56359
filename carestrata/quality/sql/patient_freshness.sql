SELECT p.patient_id, max(effective_datetime) AS last_observed,
    (DATE '2025-01-01' - last_observed::DATE)::INTEGER AS days_since
FROM $silver_patients p
LEFT JOIN $silver_observations o ON o.patient_id = p.patient_id AND effective_datetime <= '2025-01-01'
GROUP BY p.patient_id HAVING (last_observed >= '2024-12-02') IS NOT TRUE

WITH checked AS $delivered_encounters,
encounters AS (
    FROM checked WHERE encounter_id IN (SELECT id FROM $encounter_faults WHERE NOT COLUMNS('.*_.*'))
)
FROM $monthly_summary

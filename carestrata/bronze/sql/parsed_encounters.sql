SELECT document ->> 'resourceType' AS resourceType, document ->> 'id' AS id, document ->> 'status' AS status,
    CASE WHEN json_type(document, '$.class') = 'OBJECT'
        THEN from_json(document -> 'class', '{"system": "VARCHAR", "code": "VARCHAR", "display": "VARCHAR"}') END AS class,
    CASE WHEN json_type(document, '$.subject') = 'OBJECT' THEN {reference: document ->> '$.subject.reference'} END AS subject,
    CASE WHEN json_type(document, '$.period') = 'OBJECT'
        THEN from_json(document -> 'period', '{"start": "VARCHAR", "end": "VARCHAR"}') END AS period,
    CASE WHEN json_type(document, '$.serviceProvider') = 'OBJECT'
        THEN from_json(document -> 'serviceProvider', '{"reference": "VARCHAR", "display": "VARCHAR"}') END AS serviceProvider,
    [
        CASE WHEN json_type(concept) = 'OBJECT' THEN {coding: [
            CASE WHEN json_type(entry) = 'OBJECT'
                THEN from_json(entry, '{"system": "VARCHAR", "code": "VARCHAR", "display": "VARCHAR"}') END
            FOR entry IN from_json(json_extract(concept, 'coding'), '["JSON"]')
        ]} END
        FOR concept IN from_json(document -> 'type', '["JSON"]')
    ] AS type,
    line AS _raw, document IS NULL AS _malformed, source_file AS _source_file, resource_type AS _resource_type,
    delivered_at
FROM $delivered_lines WHERE resource_type = 'Encounter'

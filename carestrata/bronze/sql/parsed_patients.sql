SELECT document ->> 'resourceType' AS resourceType, document ->> 'id' AS id,
    [
        CASE WHEN json_type(entry) = 'OBJECT' THEN from_json(entry, '{"system": "VARCHAR", "value": "VARCHAR"}') END
        FOR entry IN from_json(document -> 'identifier', '["JSON"]')
    ] AS identifier,
    [
        CASE WHEN json_type(entry) = 'OBJECT'
            THEN from_json(entry, '{"use": "VARCHAR", "family": "VARCHAR", "given": ["VARCHAR"]}') END
        FOR entry IN from_json(document -> 'name', '["JSON"]')
    ] AS name,
    document ->> 'gender' AS gender, document ->> 'birthDate' AS birthDate,
    [
        CASE WHEN json_type(entry) = 'OBJECT' THEN from_json(entry,
            '{"line": ["VARCHAR"], "city": "VARCHAR", "state": "VARCHAR", "postalCode": "VARCHAR", "country": "VARCHAR"}') END
        FOR entry IN from_json(document -> 'address', '["JSON"]')
    ] AS address,
    [
        CASE WHEN json_type(entry) = 'OBJECT'
            THEN from_json(entry, '{"system": "VARCHAR", "value": "VARCHAR", "use": "VARCHAR"}') END
        FOR entry IN from_json(document -> 'telecom', '["JSON"]')
    ] AS telecom,
    [
        CASE WHEN json_type(entry) = 'OBJECT' THEN {
            other: CASE WHEN json_type(entry, '$.other') = 'OBJECT' THEN {reference: entry ->> '$.other.reference'} END,
            type: entry ->> 'type'
        } END
        FOR entry IN from_json(document -> 'link', '["JSON"]')
    ] AS link,
    line AS _raw, document IS NULL AS _malformed, source_file AS _source_file, resource_type AS _resource_type,
    delivered_at
FROM $delivered_lines WHERE resource_type = 'Patient'

SELECT document ->> 'resourceType' AS resourceType, document ->> 'id' AS id, document ->> 'status' AS status,
    CASE WHEN json_type(document, '$.code') = 'OBJECT' THEN {coding: [
        CASE WHEN json_type(entry) = 'OBJECT'
            THEN from_json(entry, '{"system": "VARCHAR", "code": "VARCHAR", "display": "VARCHAR"}') END
        FOR entry IN from_json(document -> '$.code.coding', '["JSON"]')
    ]} END AS code,
    CASE WHEN json_type(document, '$.subject') = 'OBJECT' THEN {reference: document ->> '$.subject.reference'} END AS subject,
    document ->> 'effectiveDateTime' AS effectiveDateTime,
    CASE WHEN json_type(quantity) = 'OBJECT' THEN {
        value: try_cast(regexp_extract(quantity ->> 'value', '^[-+0-9.eE ]+\z') AS DOUBLE),
        unit: quantity ->> 'unit', system: quantity ->> 'system', code: quantity ->> 'code'
    } END AS valueQuantity,
    line AS _raw, document IS NULL AS _malformed, source_file AS _source_file, resource_type AS _resource_type,
    delivered_at
FROM (SELECT *, document -> 'valueQuantity' AS quantity FROM $delivered_lines)
WHERE resource_type = 'Observation'

"""Builders for small test inputs. All names, numbers and malformed lines are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from carestrata.sources.schemas import (
    ENCOUNTER,
    OBSERVATION,
    PATIENT,
    RESOURCES,
    Resource,
)

UTC_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
TEXT = pa.string()
WHOLE = pa.int64()
REAL = pa.float64()

_row_ids = count()


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def patient(patient_id, first="Ada", last="Quill", born="1980-05-17", **fields) -> dict:
    address = {
        "line": ["1 Elm Row"],
        "city": "Eastby",
        "state": "QV",
        "postalCode": "00400",
    }
    return {
        "resourceType": "Patient",
        "id": patient_id,
        "identifier": [{"system": "mrn", "value": f"mrn-{patient_id}"}],
        "name": [{"use": "official", "family": last, "given": [first]}],
        "gender": "female",
        "birthDate": born,
        "address": [address],
        **fields,
    }


def observation(
    observation_id, subject, at, value=70.0, code="V103-7", unit="1/min", **fields
):
    return {
        "resourceType": "Observation",
        "id": observation_id,
        "status": "final",
        "code": {
            "coding": [
                {"system": "measures", "code": code, "display": f"Measure {code}"}
            ]
        },
        "subject": {"reference": f"Patient/{subject}"},
        "effectiveDateTime": at,
        "valueQuantity": {"value": value, "unit": unit},
        **fields,
    }


def encounter(
    encounter_id, subject, start, end, kind="IMP", facility="north", **fields
) -> dict:
    return {
        "resourceType": "Encounter",
        "id": encounter_id,
        "status": "finished",
        "class": {"code": kind},
        "subject": {"reference": f"Patient/{subject}"},
        "period": {"start": start, "end": end},
        "serviceProvider": {
            "reference": f"Organization/{facility}",
            "display": facility.title(),
        },
        "type": [{"coding": [{"code": "T1"}]}],
        **fields,
    }


def make_landed_table(
    resource: Resource, records: list[dict], at: str = "2024-06-01"
) -> pa.Table:
    """Build one batch of a landed table. Records may override the default audit columns."""
    audit_columns = {
        "_ingest_timestamp": utc(at),
        "_source_file": "load.ndjson",
        "_resource_type": resource.label,
        "_batch_id": 1,
    }
    fields = [
        *to_arrow_schema(resource.schema),
        *zip(audit_columns, (UTC_TIMESTAMP_TYPE, TEXT, TEXT, WHOLE)),
    ]
    rows = [
        {"_row_id": next(_row_ids), **audit_columns, **record} for record in records
    ]
    return pa.Table.from_pylist(rows, pa.schema([("_row_id", WHOLE), *fields]))


def landed(
    spark: SparkSession, resource: Resource, *records: dict, **options
) -> DataFrame:
    return spark.createDataFrame(make_landed_table(resource, list(records), **options))


def make_lines_df(
    spark: SparkSession, *lines: str | dict, batch_id: int = 1
) -> DataFrame:
    """Build one batch of raw lines in the format returned by ``read_lines``."""
    rows = [
        {
            "_raw": line if isinstance(line, str) else json.dumps(line),
            "_source_file": f"delivery-{batch_id}.ndjson",
            "_resource_type": "Observation",
            "_batch_id": batch_id,
            "_delivered_at": utc("2025-01-01") + timedelta(batch_id),
        }
        for line in lines
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def write_source(directory: Path, patients=(), observations=(), encounters=()) -> str:
    """Write one NDJSON file per resource type and return the source directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for resource, records in zip(RESOURCES, (patients, observations, encounters)):
        text = "".join(json.dumps(record) + "\n" for record in records)
        (directory / f"{resource.table}.ndjson").write_text(text)
    return str(directory)


def write_feed(
    directory: Path, records: dict[Resource, list[dict]], lines: list[tuple]
) -> str:
    """Write landed records, archived lines and small lookup tables to a data directory."""

    def write_table(name: str, rows: list[tuple], **column_types: pa.DataType) -> None:
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
        pq.write_table(table, directory / f"{name}.parquet")

    for resource in RESOURCES:
        table = make_landed_table(resource, records.get(resource, []))
        pq.write_table(table, directory / f"landed_{resource.table}.parquet")
    write_table(
        "export_lines",
        [(line_id, *line) for line_id, line in enumerate(lines)],
        line_id=WHOLE,
        batch_id=WHOLE,
        delivered_at=UTC_TIMESTAMP_TYPE,
        source_file=TEXT,
        resource_type=TEXT,
        line=TEXT,
    )
    erasure_patient_ids = (
        ["p3", "p3", "p7", "p41", "P1", "p9 ", None] if records else []
    )
    requests = [
        (i, patient_id, utc("2024-11-01"))
        for i, patient_id in enumerate(erasure_patient_ids)
    ]
    write_table(
        "erasure_requests",
        requests,
        request_id=WHOLE,
        patient_id=TEXT,
        requested_at=UTC_TIMESTAMP_TYPE,
    )
    write_table(
        "organizations", _ORGANIZATIONS, org_id=TEXT, org_name=TEXT, parent_id=TEXT
    )
    write_table(
        "vital_ranges", _RANGES, loinc_code=TEXT, unit=TEXT, low=REAL, high=REAL
    )
    conversions = [(code, unit, unit, 1.0, 0.0) for code, unit in _UNITS.items()]
    write_table(
        "unit_conversions",
        [
            *conversions,
            ("V101-1", "kPa", "mmHg", 7.5, 0.0),
            ("V105-2", "K", "Cel", 1.0, -273.15),
        ],
        loinc_code=TEXT,
        unit=TEXT,
        standard_unit=TEXT,
        factor=REAL,
        addend=REAL,
    )
    return str(directory)


_UNITS = {
    "V101-1": "mmHg",
    "V102-9": "mmHg",
    "V103-7": "1/min",
    "V105-2": "Cel",
    "V106-0": "%",
    "V109-4": "kg/m^2",
}
_RANGES = [
    ("V101-1", "mmHg", 50.0, 260.0),
    ("V102-9", "mmHg", None, 140.0),
    ("V103-7", "1/min", 20.0, None),
    ("V106-0", "%", 50.0, 100.0),
]
# Covers a multi-level hierarchy, a cycle, a self-reference and a dangling parent reference.
_ORGANIZATIONS = [
    ("north", "North", "group"),
    ("south", "Twin", "north"),
    ("group", None, "ring-a"),
    ("ring-a", "Twin", "ring-b"),
    ("ring-b", "Ring", "ring-a"),
    ("east", "East", "east"),
    ("west", "West", "gone"),
    ("idle", "Idle", None),
]
_MISSING_VALUES = [None, "", " ", "null", " NULL ", "Null"]
_EDGE_CASE_IDS = ["P1", " p1", "\uff5e", "😀"]
_RARE_STATUSES = ["amended", "cancelled", "entered-in-error", "FINAL", None]
_EDGE_CASE_TIMESTAMPS = [
    "2024",
    "2024-02",
    " 2024-02-29 ",
    "2024-03-01T10:00",
    "2024-03-01T10:00Z",
    "2024-03-31T23:30-05:00",
    "2024-03-01T10:00:00.1234567",
    "1969-12-31T23:59:59.5Z",
    "2037-01-01T00:00:00Z",
    "9999-01-01",
    "2024-02-30",
    "2024-03-01T24:00:00Z",
    "2024-03-01 10:00:00",
    "17/03/2024",
    "unknown",
]
_BIRTH_DATES = [
    "1899-12-31",
    "1900",
    "1960-01-01",
    "1960-01-02",
    "1996-02-29",
    "2007-01",
    "2007-01-02",
]
_LOAD_DATES = [
    "2023-03-01",
    "2024-01-01",
    "2024-01-31",
    "2024-07-01",
    "2024-12-01",
    "2025-01-01",
]
_MALFORMED_LINES = [
    "",
    " \t ",
    "[]",
    "null",
    "417",
    "{}",
    "<html>bad gateway</html>",
    '{"resourceType":"Patient","id":"cut',
    '{"id":"twice"} {"id":"again"}',
    '{"id":"tail"}]',
    "{'id':'single'}",
    '{"id":"nan","value":NaN}',
    '\ufeff{"id":"marked"}',
    ' {"id" : 17, "resourceType":"Pati\\u0065nt", "name":"plain", "gender":true, "subject":"x"}\t',
    '{"id":"shapes","name":["x",{"given":"y","family":"kept"}],"address":[{"postalCode":4502}]}',
    '{"id":"quoted","valueQuantity":{"value":"12.5","unit":"%"},"Meta":{"a":[[1],null]}}',
    '{"id":"worded","valueQuantity":{"value":"high","unit":"%"},"meta":"text","a.b c`":""}',
    '{"id":"flagged","valueQuantity":{"value":true},"class":"ward","META":null,"unused":null}',
]


class _RecordGenerator:
    """Generates records from small value pools so ties, duplicates and boundary values are common."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, *edge_cases):
        return default if self.random.random() < 0.88 else self.pick(*edge_cases)

    def text(self, *choices):
        return self.mostly(self.pick(*choices), *_MISSING_VALUES)

    def entries(self, factory):
        items = [self.mostly(factory(), None) for _ in range(self.pick(1, 1, 2, 3))]
        return self.mostly(items, None, [])

    def moment(self) -> datetime:
        base_time = utc(
            self.pick("2023-01-01", "2024-01-01", "2024-07-01", "2024-12-02")
        )
        return base_time + timedelta(
            self.pick(-30, -7, -1, 0, 1, 7, 30), 0, self.pick(0, 0, 0, 1)
        )

    def spelled(self, timestamp: datetime):
        tz = timezone(timedelta(minutes=self.pick(0, -300, 330)))
        text = (
            timestamp.astimezone(tz).isoformat().replace("+00:00", self.pick("Z", ""))
        )
        return self.mostly(text, *_EDGE_CASE_TIMESTAMPS, *_MISSING_VALUES)

    def subject(self) -> dict | None:
        key = self.pick("p0", *(f"p{self.random.randrange(45)}" for _ in range(2)))
        variants = [
            f"https://h/Patient/{key}",
            f"Patient/{key}/_history/3",
            f"Group/{key}",
            key,
        ]
        invalid_references = [
            f"patient/{key}",
            f"RelatedPatient/{key}",
            f"Patient/{key} ",
            "Patient/",
        ]
        reference = self.mostly(
            f"Patient/{key}", *variants, *invalid_references, *_MISSING_VALUES
        )
        return self.mostly({"reference": reference}, {"reference": reference}, None)

    def concept(self, *codes) -> dict:
        return {
            "coding": self.entries(
                lambda: {"code": self.text(*codes), "display": "Ünï"}
            )
        }

    def patient(self) -> dict:
        def make_identifier():
            value = self.pick("filler", str(self.random.randrange(40)))
            return {"system": self.text("mrn"), "value": self.text(value)}

        def make_name():
            given = self.entries(lambda: self.text("Ada", "Zoë", "Zoe\u0308"))
            return {
                "use": self.text("old"),
                "family": self.text("Quill", "quill "),
                "given": given,
            }

        def make_address():
            location = {
                "state": self.text("QV", "qv"),
                "postalCode": self.text("00400", "00400-1"),
            }
            return {
                "line": self.entries(lambda: self.text("1 Elm Row")),
                "city": "Eastby",
                **location,
            }

        def make_link():
            return {
                "other": self.subject(),
                "type": self.pick("replaced-by", "replaces"),
            }

        return {
            "resourceType": self.mostly(
                "Patient", "patient", "Group", *_MISSING_VALUES
            ),
            "id": self.mostly(
                f"p{self.random.randrange(40)}", *_EDGE_CASE_IDS, *_MISSING_VALUES
            ),
            "identifier": self.entries(make_identifier),
            "name": self.entries(make_name),
            "gender": self.mostly(
                self.pick("male", "female"), "Male", "F", "unknown", *_MISSING_VALUES
            ),
            "birthDate": self.text(
                *_BIRTH_DATES,
                "2025-01-01",
                "2025-01-02",
                self.pick(*_EDGE_CASE_TIMESTAMPS),
            ),
            "address": self.entries(make_address),
            "telecom": self.entries(
                lambda: {"system": "phone", "value": self.text("555-0100")}
            ),
            "link": self.pick(None, self.entries(make_link)),
        }

    def observation(self) -> dict:
        code = self.pick(*_UNITS, "V101-1", "V102-9")
        value = self.pick(20.0, 50.0, 72.5, 89.0, 90.0, 100.0, 139.0, 140.0)
        quantity = {
            "value": self.mostly(
                value, None, 0.0, -0.0, -1.0, 9999.0, float("nan"), float("inf")
            ),
            "unit": self.mostly(_UNITS[code], "kPa", "K", "mmhg", *_MISSING_VALUES),
        }
        return {
            "resourceType": self.mostly("Observation", "Patient", *_MISSING_VALUES),
            "id": self.text(f"o{self.random.randrange(1500)}"),
            "status": self.mostly("final", *_RARE_STATUSES),
            "code": self.concept(code),
            "subject": self.subject(),
            "effectiveDateTime": self.spelled(self.moment()),
            "valueQuantity": self.mostly(quantity, quantity, None),
        }

    def encounter(self) -> dict:
        start = self.moment()
        end = start + timedelta(self.pick(0, 0, 1, 1, 6, 7, 23, 365, -1))
        facility = self.pick("north", "south", "east", "west", "ring-b", "unlisted")
        reference = self.text(f"Organization/{facility}")
        provider = {"reference": reference, "display": self.text("A", "B")}
        classes = ["IMP", "IMP", "EMER", "AMB", "VR", "imp"]
        return {
            "resourceType": self.mostly("Encounter", "Patient", *_MISSING_VALUES),
            "id": self.text(
                self.pick("e", "E", "\uff5e", "😀") + str(self.random.randrange(150))
            ),
            "status": self.mostly(
                "finished", "in-progress", "in-progress", "Finished", None
            ),
            "class": self.mostly({"code": self.pick(*classes)}, None),
            "subject": self.subject(),
            "period": {
                "start": self.spelled(start),
                "end": self.mostly(self.spelled(end), None),
            },
            "serviceProvider": self.mostly(provider, None),
            "type": self.entries(lambda: self.concept("T1", "T2")),
        }

    def landed(self, factory, size: int) -> list[dict]:
        records = [factory() for _ in range(size)]
        records += self.random.sample(records, size // 5)
        rows = []
        for row_id, record in zip(
            self.random.sample(range(-size, size), len(records)), records
        ):
            load_index = self.random.randrange(len(_LOAD_DATES))
            audit_columns = {
                "_ingest_timestamp": utc(_LOAD_DATES[load_index]),
                "_batch_id": load_index * load_index,
            }
            rows.append(
                {
                    **record,
                    **audit_columns,
                    "_row_id": row_id,
                    "_source_file": self.pick("a", "b"),
                }
            )
        return rows + self.random.sample(rows, size // 10)

    def lines(self, resource_type: str, factory) -> list[tuple]:
        pool = [
            json.dumps(factory(), ensure_ascii=self.pick(True, False))
            for _ in range(60)
        ]
        return [
            (
                batch_id,
                utc(f"2025-01-0{day}"),
                f"{prefix} {resource_type}+{batch_id}%20é.ndjson",
                resource_type,
                line,
            )
            for batch_id, day in ((7, 1), (9, 3), (12, 2))
            for prefix in ("_a=1", ".b")
            for line in self.random.choices(pool, k=20)
            + self.random.sample(_MALFORMED_LINES, 12)
        ]


def write_edge_case_feed(directory: Path, seed: int = 1) -> str:
    """Write a small feed with many invalid values, ties and boundary timestamps.

    The data is skewed: about a third of patient references point to one patient.
    """
    generator = _RecordGenerator(seed)
    factories = {
        PATIENT: generator.patient,
        OBSERVATION: generator.observation,
        ENCOUNTER: generator.encounter,
    }
    sizes = {PATIENT: 120, OBSERVATION: 1800, ENCOUNTER: 900}
    records = {
        resource: generator.landed(factory, sizes[resource])
        for resource, factory in factories.items()
    }
    lines = [
        line
        for resource, factory in factories.items()
        for line in generator.lines(resource.label, factory)
    ]
    return write_feed(
        directory, records, [*lines, (9, utc("2025-01-03"), "007", "Device", "{}")]
    )

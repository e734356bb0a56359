"""The three resource types in the feed, and the schemas of all input tables.

Inputs are read with explicit schemas. This avoids a schema inference pass, and a field missing
from every file reads as null instead of failing the job.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
WHOLE = LongType()
REAL = DoubleType()
INSTANT = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _struct_array(**fields: DataType) -> ArrayType:
    return ArrayType(_struct(**fields))


_CODING = _struct(system=TEXT, code=TEXT, display=TEXT)
_CONCEPT = _struct(coding=ArrayType(_CODING))
_REFERENCE = _struct(reference=TEXT)
_AUDIT = _struct(
    _ingest_timestamp=INSTANT, _source_file=TEXT, _resource_type=TEXT, _batch_id=WHOLE
)


@dataclass(frozen=True)
class Resource:
    """A resource type: its label in the feed, table name, silver primary key and schema."""

    label: str
    table: str
    key: str
    schema: StructType

    @property
    def landed_schema(self) -> StructType:
        """The landing schema: the loader's row id, the resource fields, then the audit columns."""
        return StructType([StructField("_row_id", WHOLE), *self.schema, *_AUDIT])


PATIENT = Resource(
    "Patient",
    "patients",
    "patient_id",
    _struct(
        resourceType=TEXT,
        id=TEXT,
        identifier=_struct_array(system=TEXT, value=TEXT),
        name=_struct_array(use=TEXT, family=TEXT, given=ArrayType(TEXT)),
        gender=TEXT,
        birthDate=TEXT,
        address=_struct_array(
            line=ArrayType(TEXT), city=TEXT, state=TEXT, postalCode=TEXT, country=TEXT
        ),
        telecom=_struct_array(system=TEXT, value=TEXT, use=TEXT),
        link=_struct_array(other=_REFERENCE, type=TEXT),
    ),
)

OBSERVATION = Resource(
    "Observation",
    "observations",
    "observation_id",
    _struct(
        resourceType=TEXT,
        id=TEXT,
        status=TEXT,
        code=_CONCEPT,
        subject=_REFERENCE,
        effectiveDateTime=TEXT,
        valueQuantity=_struct(value=REAL, unit=TEXT, system=TEXT, code=TEXT),
    ),
)

ENCOUNTER = Resource(
    "Encounter",
    "encounters",
    "encounter_id",
    _struct(
        resourceType=TEXT,
        id=TEXT,
        status=TEXT,
        **{"class": _CODING},
        subject=_REFERENCE,
        period=_struct(start=TEXT, end=TEXT),
        serviceProvider=_struct(reference=TEXT, display=TEXT),
        type=ArrayType(_CONCEPT),
    ),
)

RESOURCES = (PATIENT, OBSERVATION, ENCOUNTER)
RESOURCES_BY_TABLE = {resource.table: resource for resource in RESOURCES}

INPUT_SCHEMAS = {
    **{f"landed_{resource.table}": resource.landed_schema for resource in RESOURCES},
    "export_lines": _struct(
        line_id=WHOLE,
        batch_id=WHOLE,
        delivered_at=INSTANT,
        source_file=TEXT,
        resource_type=TEXT,
        line=TEXT,
    ),
    "erasure_requests": _struct(
        request_id=WHOLE, patient_id=TEXT, requested_at=INSTANT
    ),
    "organizations": _struct(org_id=TEXT, org_name=TEXT, parent_id=TEXT),
    "vital_ranges": _struct(loinc_code=TEXT, unit=TEXT, low=REAL, high=REAL),
    "unit_conversions": _struct(
        loinc_code=TEXT, unit=TEXT, standard_unit=TEXT, factor=REAL, addend=REAL
    ),
}

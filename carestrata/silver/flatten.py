"""Flatten nested bronze resources into typed silver rows.

For arrays of names, addresses, identifiers or codings, only the first (primary) element is kept.
See ``children`` for the remaining elements.
"""

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, sha2

from carestrata.functions.references import extract_reference_id
from carestrata.functions.text import finite, present
from carestrata.functions.times import parse_date, parse_instant
from carestrata.operators.versions import get_latest_records
from carestrata.sources.schemas import ENCOUNTER, OBSERVATION, PATIENT, Resource

# Sort keys for resource versions. The loader's row ID breaks ties where available. NDJSON lines
# have no row ID, so a content hash is used as a deterministic tie-breaker.
INGESTION_ORDER = ("_ingest_timestamp", "_row_id")
DELIVERY_ORDER = ("_delivered_at", "_source_file", "_content_key")

# Event-time column of each silver fact table.
EVENT_TIME_COLUMNS = {OBSERVATION: "effective_datetime", ENCOUNTER: "admit_ts"}


def _patient_columns() -> dict[str, Column]:
    first_name = present(get(get("name.given", 0), 0))
    last_name = present(get("name.family", 0))
    return {
        "patient_id": present("id"),
        "display_name_fallback": coalesce(first_name, last_name),
        "first_name": first_name,
        "last_name": last_name,
        "gender": present("gender"),
        "birth_date": parse_date("birthDate"),
        "city": present(get("address.city", 0)),
        "state": present(get("address.state", 0)),
        "postal_code": present(get("address.postalCode", 0)),
        "country": present(get("address.country", 0)),
        "mrn": present(get("identifier.value", 0)),
    }


def _observation_columns() -> dict[str, Column]:
    return {
        "observation_id": present("id"),
        "status": present("status"),
        "loinc_code": present(get("code.coding.code", 0)),
        "observation_name": present(get("code.coding.display", 0)),
        "value_numeric": finite(col("valueQuantity.value")),
        "value_unit": present("valueQuantity.unit"),
        "effective_datetime": parse_instant("effectiveDateTime"),
        "_ingest_timestamp": col("_ingest_timestamp"),
        "patient_id": extract_reference_id("subject.reference", "Patient"),
    }


def _encounter_columns() -> dict[str, Column]:
    primary_type = get(get("type.coding", 0), 0)
    return {
        "encounter_id": present("id"),
        "patient_id": extract_reference_id("subject.reference", "Patient"),
        "status": present("status"),
        "class_code": present("class.code"),
        "class_display": present("class.display"),
        "type_code": present(primary_type["code"]),
        "type_display": present(primary_type["display"]),
        "facility_id": extract_reference_id(
            "serviceProvider.reference", "Organization"
        ),
        "facility_name": present("serviceProvider.display"),
        "admit_ts": parse_instant("period.start"),
        "discharge_ts": parse_instant("period.end"),
    }


_COLUMN_BUILDERS = {
    PATIENT: _patient_columns,
    OBSERVATION: _observation_columns,
    ENCOUNTER: _encounter_columns,
}


@lru_cache
def _build_session_expressions(
    _: SparkContext, resource: Resource
) -> dict[str, Column]:
    return {
        name: expr.alias(name) for name, expr in _COLUMN_BUILDERS[resource]().items()
    }


def _get_column_expressions(resource: Resource) -> dict[str, Column]:
    """Return a table's column expressions, cached because building them takes hundreds of JVM calls."""
    return _build_session_expressions(SparkContext.getOrCreate(), resource)


def get_silver_column_names(resource: Resource) -> list[str]:
    """Return a silver table's column names in schema order."""
    return list(_get_column_expressions(resource))


def silver_column(resource: Resource, name: str) -> Column:
    """Return the expression that derives a silver column from bronze rows."""
    return _get_column_expressions(resource)[name]


def content_key(line: Column | str) -> Column:
    """Return the SHA-256 hash of a raw line, used to detect byte-identical redeliveries."""
    return sha2(line, 256)


def get_version_order(df: DataFrame) -> tuple[str, ...]:
    """Return the version ordering columns for a bronze table or a DataFrame derived from it."""
    return INGESTION_ORDER if "_row_id" in df.columns else DELIVERY_ORDER


def _select_with_order(bronze: DataFrame, columns: dict[str, Column]) -> DataFrame:
    if get_version_order(bronze) == DELIVERY_ORDER:
        bronze = bronze.withColumn("_content_key", content_key("_raw"))
    missing_order_columns = [
        name for name in get_version_order(bronze) if name not in columns
    ]
    return bronze.select(*columns.values(), *missing_order_columns)


def flatten(bronze: DataFrame, resource: Resource, *extra_columns: str) -> DataFrame:
    """Flatten all bronze rows to the silver schema, plus ``extra_columns`` and version ordering columns."""
    return _select_with_order(
        bronze,
        _get_column_expressions(resource) | {name: col(name) for name in extra_columns},
    )


def versions(bronze: DataFrame, resource: Resource) -> DataFrame:
    """Flatten bronze rows and drop those without an ID."""
    return flatten(bronze, resource).where(col(resource.key).isNotNull())


def get_current_versions(bronze: DataFrame, resource: Resource) -> DataFrame:
    """Return the latest flattened row for each ID, without merging fields across versions."""
    return get_latest_records(
        versions(bronze, resource), [resource.key], get_version_order(bronze)
    )


def to_silver(bronze: DataFrame, resource: Resource) -> DataFrame:
    """Flatten and deduplicate a bronze table into silver, keeping the latest version of each ID."""
    return get_current_versions(bronze, resource).select(
        *get_silver_column_names(resource)
    )


def select_current_fields(
    bronze: DataFrame, resource: Resource, **fields: Column
) -> DataFrame:
    """Select the silver key and ``fields`` from the same versions that ``to_silver`` keeps."""
    columns = {resource.key: present("id"), **fields}
    projected = _select_with_order(
        bronze, {name: expr.alias(name) for name, expr in columns.items()}
    )
    rows_with_id = projected.where(col(resource.key).isNotNull())
    return get_latest_records(
        rows_with_id, [resource.key], get_version_order(bronze)
    ).select(*columns)

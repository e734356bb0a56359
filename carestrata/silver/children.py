"""Child tables for array fields that silver reduces to their first element.

All are built from the same resource version as silver. Positions are zero-based. Null elements
are dropped without renumbering the rest, so position 0 always matches silver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, posexplode, transform

from carestrata.functions.text import concat_non_empty, present
from carestrata.operators.joins import union_with_labels
from carestrata.silver.flatten import select_current_fields
from carestrata.sources.schemas import ENCOUNTER, OBSERVATION, PATIENT, Resource


def _explode_entries(
    df: DataFrame, array_column: str, position_column: str = "position"
) -> DataFrame:
    exploded = df.select("*", posexplode(array_column).alias(position_column, "entry"))
    return exploded.where(col("entry").isNotNull())


def names(patients: DataFrame) -> DataFrame:
    """Return one row per name for each bronze patient."""
    return _explode_entries(
        select_current_fields(patients, PATIENT, name=col("name")), "name"
    ).select(
        "patient_id",
        "position",
        present("entry.use").alias("name_use"),
        present("entry.family").alias("family"),
        concat_non_empty("entry.given", " ").alias("given_names"),
    )


def addresses(patients: DataFrame) -> DataFrame:
    """Return one row per current or previous address for each bronze patient."""
    return _explode_entries(
        select_current_fields(patients, PATIENT, address=col("address")), "address"
    ).select(
        "patient_id",
        "position",
        concat_non_empty("entry.line", ", ").alias("street"),
        present("entry.city").alias("city"),
        present("entry.state").alias("state"),
        present("entry.postalCode").alias("postal_code"),
        present("entry.country").alias("country"),
        (col("position") == 0).alias("is_primary"),
    )


def identifiers_and_contacts(patients: DataFrame) -> DataFrame:
    """Return one row per identifier, phone number or email address for each bronze patient."""
    current_patients = select_current_fields(
        patients, PATIENT, identifier=col("identifier"), telecom=col("telecom")
    )
    null_use = lit(None).cast("string")
    identifiers = transform(
        "identifier", lambda entry: entry.withField("use", null_use)
    )
    unpivoted = current_patients.withColumn("identifier", identifiers).unpivot(
        "patient_id", ["identifier", "telecom"], "kind", "entries"
    )
    return _explode_entries(unpivoted, "entries").select(
        "patient_id",
        "kind",
        "position",
        present("entry.system").alias("entry_system"),
        present("entry.value").alias("entry_value"),
        present("entry.use").alias("entry_use"),
    )


def _explode_concepts(
    bronze: DataFrame, resource: Resource, coding_arrays: Column
) -> DataFrame:
    return select_current_fields(bronze, resource, concepts=coding_arrays).select(
        col(resource.key).alias("resource_id"),
        posexplode("concepts").alias("concept_position", "codings"),
    )


def codings(observations: DataFrame, encounters: DataFrame) -> DataFrame:
    """Return all codings of observation codes and encounter types, including site-specific codes."""
    concepts = union_with_labels(
        {
            OBSERVATION.table: _explode_concepts(
                observations, OBSERVATION, array("code.coding")
            ),
            ENCOUNTER.table: _explode_concepts(
                encounters, ENCOUNTER, col("type.coding")
            ),
        }
    )
    return _explode_entries(concepts, "codings", "coding_position").select(
        "table_name",
        "resource_id",
        "concept_position",
        "coding_position",
        present("entry.system").alias("code_system"),
        present("entry.code").alias("code"),
        present("entry.display").alias("display"),
    )

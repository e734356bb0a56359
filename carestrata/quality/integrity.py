"""Cross-table checks for referential integrity, physiological ranges and freshness."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from carestrata.functions.times import timestamp_literal, utc_date
from carestrata.operators.joins import join_null_safe, union_with_labels, union_all
from carestrata.silver.readings import with_range_check
from carestrata.sources.schemas import Resource
from carestrata.sources.workspace import materialise

READING_COLUMNS = (
    "observation_id",
    "patient_id",
    "loinc_code",
    "value_numeric",
    "value_unit",
    "effective_datetime",
)


def find_unknown_patient_ids(
    facts: Iterable[DataFrame], patients: DataFrame
) -> DataFrame:
    """Return the distinct patient ids in ``facts`` that are missing from ``patients``, including null."""
    referenced_ids = union_all(df.select("patient_id") for df in facts).distinct()
    return referenced_ids.join(
        patients.select("patient_id").distinct(), "patient_id", "left_anti"
    )


def orphans(facts: Mapping[Resource, DataFrame], unknown_ids: DataFrame) -> DataFrame:
    """Return silver records with a null or unknown patient id, per ``find_unknown_patient_ids``.

    The ids are materialised first so that Spark knows their size and, if they are small enough,
    broadcasts them instead of shuffling the fact tables by patient id.
    """
    records = union_with_labels(
        {
            resource.table: df.select(
                col(resource.key).alias("resource_id"), "patient_id"
            )
            for resource, df in facts.items()
        }
    )
    materialised_ids = materialise(unknown_ids, "unknown-patients")
    reason = when(col("patient_id").isNull(), "no_reference").otherwise(
        "unknown_patient"
    )
    unmatched_df = join_null_safe(
        records, materialised_ids, ["patient_id"], "left_semi"
    )
    return unmatched_df.withColumn("reason", reason)


def find_range_violations(observations: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return observations outside the range for their code and unit. Units aren't converted."""
    violations = with_range_check(observations, ranges).where(
        col("direction").isNotNull()
    )
    return violations.select(*READING_COLUMNS, "low", "high", "direction")


def find_stale_patients(
    patients: DataFrame, observations: DataFrame, as_of: date | datetime, days: int = 30
) -> DataFrame:
    """Return patients with no observation in the ``days`` up to ``as_of``, and when last observed."""
    as_of_df = observations.where(col("effective_datetime") <= timestamp_literal(as_of))
    latest_df = as_of_df.groupBy("patient_id").agg(
        F.max("effective_datetime").alias("last_observed")
    )
    is_stale = col("last_observed") < timestamp_literal(as_of - timedelta(days))
    return (
        patients.select("patient_id")
        .join(latest_df, "patient_id", "left")
        .where(col("last_observed").isNull() | is_stale)
        .withColumn(
            "days_since",
            datediff(utc_date(timestamp_literal(as_of)), utc_date("last_observed")),
        )
    )

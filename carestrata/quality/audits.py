"""Audit reports on how source systems format values and how silver parses them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    substring,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.types import DoubleType, StructField, TimestampType

from carestrata.functions.references import classify_reference, extract_reference_id
from carestrata.functions.text import present
from carestrata.functions.times import ZONE_PATTERN, parse_date, parse_instant
from carestrata.operators.joins import union_with_labels, union_all
from carestrata.quality.checks import is_not_in
from carestrata.quality.suites import VALUE_SETS
from carestrata.session import create_small_dataframe
from carestrata.sources.schemas import ENCOUNTER, OBSERVATION, PATIENT, Resource

Tables = Mapping[Resource, DataFrame]

_TIME_FIELDS = {
    "birthDate": (PATIENT, parse_date),
    "effectiveDateTime": (OBSERVATION, parse_instant),
    "period.start": (ENCOUNTER, parse_instant),
    "period.end": (ENCOUNTER, parse_instant),
}


def union_tables(tables: Tables, *columns: Column | str) -> DataFrame:
    """Union the given columns of several tables, with a leading ``table_name`` column."""
    return union_with_labels(
        {resource.table: df.select(*columns) for resource, df in tables.items()}
    )


def audit_reference_formats(bronze: Tables) -> DataFrame:
    """Count the bronze rows and distinct patients for each patient reference format."""
    reference = col("reference")
    reference_format = classify_reference(reference, "Patient").alias("form")
    per_format = union_tables(bronze, "subject.reference").groupBy(
        "table_name", reference_format
    )
    return per_format.agg(
        count("*").alias("row_count"),
        count_distinct(extract_reference_id(reference, "Patient")).alias(
            "patient_count"
        ),
    )


def _classify_time_value(field: str, parsed: Column) -> Column:
    text = trim(field)
    return (
        when(present(field).isNull(), "missing")
        .when(parsed.isNull(), "unreadable")
        .when(length(text) == len("YYYY"), "year")
        .when(length(text) == len("YYYY-MM"), "month")
        .when(length(text) == len("YYYY-MM-DD"), "day")
        .when(substring(text, -6, 6).rlike(rf"{ZONE_PATTERN}\z"), "zoned")
        .otherwise("unzoned")
    )


def audit_time_parsing(bronze: Tables) -> DataFrame:
    """Report each time field's share of values that are missing, unparseable or of each precision."""
    outcomes = {
        field: bronze[resource].select(
            _classify_time_value(field, parse(field)).alias("outcome")
        )
        for field, (resource, parse) in _TIME_FIELDS.items()
    }
    per_outcome = union_with_labels(outcomes, "field").groupBy("field", "outcome")
    share = col("row_count") / F.sum("row_count").over(Window.partitionBy("field"))
    return per_outcome.agg(count("*").alias("row_count")).withColumn("share", share)


def audit_resource_types(bronze: Tables) -> DataFrame:
    """Count the rows per batch whose ``resourceType`` is missing or differs from the loader's label."""
    declared_type = present("resourceType")
    df = union_tables(
        bronze, col("_batch_id").alias("batch_id"), "resourceType", "_resource_type"
    )
    counts = df.groupBy("table_name", "batch_id").agg(
        count("*").alias("total_rows"),
        count_if(declared_type.isNull()).alias("missing_rows"),
        count_if(declared_type != col("_resource_type")).alias("mismatched_rows"),
    )
    return counts.withColumn(
        "passed", col("missing_rows") + col("mismatched_rows") == 0
    )


def find_invalid_values(silver: Tables) -> DataFrame:
    """Return each value outside its value set, with a row count and an example record id."""

    def select_invalid_rows(resource: Resource) -> DataFrame:
        column, allowed = VALUE_SETS[resource]
        invalid_df = silver[resource].where(is_not_in(column, allowed))
        return invalid_df.select(
            lit(resource.table).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).alias("invalid_value"),
            col(resource.key).alias("id"),
        )

    violations = union_all(map(select_invalid_rows, silver))
    per_value = violations.groupBy("table_name", "column_name", "invalid_value")
    return per_value.agg(count("*").alias("row_count"), F.min("id").alias("example_id"))


def _comparable_text(field: StructField) -> Column:
    """Cast a column to strings that are equal if and only if the original values are."""
    value = col(field.name)
    if field.dataType == TimestampType():
        value = unix_micros(value)
    elif field.dataType == DoubleType():
        value = value + 0.0  # Normalise -0.0 to 0.0
    return value.cast("string").alias(field.name)


def profile_columns(tables: Tables) -> DataFrame:
    """Compute each column's null count, distinct count and the count of its most frequent value."""
    spark = next(iter(tables.values())).sparkSession
    group_keys = ["table_name", "column_name"]
    unpivoted = {
        resource.table: df.select(*map(_comparable_text, df.schema)).unpivot(
            [], df.columns, "column_name", "value"
        )
        for resource, df in tables.items()
    }
    # Add a zero count for every column so that empty tables still appear in the result.
    zero_counts = [
        (resource.table, name, None, 0)
        for resource, df in tables.items()
        for name in df.columns
    ]
    counts = union_with_labels(unpivoted).groupBy(*group_keys, "value").count()
    counts = counts.union(
        create_small_dataframe(spark, zero_counts, counts.schema.toDDL())
    )
    is_not_null = col("value").isNotNull()
    row_count = col("count")
    return counts.groupBy(*group_keys).agg(
        F.sum(row_count).alias("total_rows"),
        F.sum(when(is_not_null, 0).otherwise(row_count)).alias("null_rows"),
        count("value").alias("distinct_values"),
        F.max(when(is_not_null, row_count).otherwise(0)).alias("top_value_rows"),
    )

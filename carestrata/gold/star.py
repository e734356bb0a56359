"""A star schema of encounters for dashboards, with patient attributes as of admission."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    min_by,
    month,
    struct,
    unix_micros,
    weekday,
    when,
    year,
)

from carestrata.functions.times import utc_date
from carestrata.gold.encounters import with_month
from carestrata.gold.readmissions import select_timeline_columns, with_readmission_flag
from carestrata.operators.joins import union_all
from carestrata.operators.timelines import Timeline, running_max
from carestrata.session import run_concurrently, create_small_dataframe
from carestrata.sources.tables import Table
from carestrata.sources.workspace import materialise

# Surrogate key of each dimension's unknown member, used for missing or unknown values.
UNKNOWN = "unknown"
DIMENSIONS = ("patient", "facility", "type", "date")


class ReferentialIntegrityError(RuntimeError):
    """A foreign key does not match exactly one dimension row. The fact table is unchanged."""


def _key(dimension: str, *natural_key_cols: str) -> Column:
    """Hash the natural key into a surrogate key that is stable across reruns."""
    parts = [col(name).cast("string") for name in natural_key_cols]
    hashed_key = when(concat(*parts).isNotNull(), md5(concat_ws("/", *parts)))
    return hashed_key.otherwise(UNKNOWN).alias(f"{dimension}_key")


def _build_dimensions(
    stays: DataFrame, history: DataFrame, organizations: DataFrame
) -> list[DataFrame]:
    patient_cols = ["patient_id", "version_no", "gender", "state", "postal_code"]
    patient_key = _key("patient", "version_no", "patient_id")
    org_names = organizations.select(col("org_id").alias("facility_id"), "org_name")
    facilities = (
        stays.select("facility_id").distinct().join(org_names, "facility_id", "full")
    )
    display_counts = stays.groupBy("type_code", "type_display").count()
    frequency_order = when(
        col("type_display").isNotNull(), struct(-col("count"), "type_display")
    )
    types = display_counts.groupBy("type_code").agg(
        min_by("type_display", frequency_order).alias("type_name")
    )
    date_parts = [
        part("admit_date").alias(part.__name__) for part in (year, month, weekday)
    ]
    return [
        history.select(patient_key, *patient_cols, "valid_from", "valid_to"),
        facilities.select(_key("facility", "facility_id"), "*"),
        types.select(_key("type", "type_code"), "*"),
        stays.select("admit_date")
        .distinct()
        .select(_key("date", "admit_date"), "*", *date_parts),
    ]


def _with_patient_key(stays: DataFrame, patients: DataFrame) -> DataFrame:
    """Add ``patient_key`` using an as-of join on admission time.

    A patient's first version has no lower bound. Stays with no admission time get the latest one.
    """
    start_micros = when(col("version_no") > 1, unix_micros("valid_from")).otherwise(
        -(2**63)
    )
    patient_versions = patients.where(col("patient_key") != UNKNOWN).select(
        "patient_id",
        start_micros.alias("_at"),
        struct("version_no", "patient_key").alias("_state"),
    )
    admissions = stays.withColumn(
        "_at", coalesce(unix_micros("admit_ts"), lit(2**63 - 1))
    )
    # Patient versions have a null encounter id, so they sort before admissions on timestamp ties.
    order = ["_at", "encounter_id"]
    events = union_all([admissions, patient_versions])
    timeline = Timeline.of(
        events, ["patient_id"], order, identity=["patient_id", *order]
    )
    joined = timeline.before(_held=running_max(col("_state"))).rows.where(
        col("_state").isNull()
    )
    return joined.withColumn("patient_key", coalesce("_held.patient_key", lit(UNKNOWN)))


def publish(
    encounters: DataFrame, history: DataFrame, organizations: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``dim_<name>`` and ``fact_encounter``, then read them back and return their join.

    ``history`` is the SCD Type 2 patient history. The fact table is published only if every
    foreign key matches exactly one dimension row.
    """
    spark = encounters.sparkSession
    stays = select_timeline_columns(
        encounters, "class_code", "facility_id", "type_code", "type_display"
    )
    stays = with_readmission_flag(stays).withColumn("admit_date", utc_date("admit_ts"))
    stays = materialise(stays, "stays")
    dimension_dfs = dict(
        zip(DIMENSIONS, _build_dimensions(stays, history, organizations))
    )

    def write_dimension(name: str) -> DataFrame:
        table = Table(spark, f"{output_dir}/dim_{name}")
        key = f"{name}_key"
        unknown_member = create_small_dataframe(spark, [(UNKNOWN,)], f"{key} string")
        table.replace(
            union_all([dimension_dfs[name].where(col(key) != UNKNOWN), unknown_member])
        )
        return table.read()

    dimensions = {
        df.columns[0]: df for df in run_concurrently(spark, write_dimension, DIMENSIONS)
    }

    def check_foreign_keys(written: DataFrame) -> None:
        def has_violations(key: str) -> bool:
            unique_keys = dimensions[key].groupBy(key).count().where("count = 1")
            return (
                not written.select(key)
                .distinct()
                .join(unique_keys, key, "left_anti")
                .isEmpty()
            )

        if any(run_concurrently(spark, has_violations, dimensions)):
            raise ReferentialIntegrityError(
                f"facts and dimensions in {output_dir} don't match"
            )

    facts = with_month(_with_patient_key(stays, dimensions["patient_key"])).select(
        "encounter_id",
        "patient_id",
        "class_code",
        "patient_key",
        _key("facility", "facility_id"),
        _key("type", "type_code"),
        _key("date", "admit_date"),
        "los_hours",
        "is_readmission",
        "year_month",
    )
    table = Table(spark, f"{output_dir}/fact_encounter", "year_month")
    table.replace(facts, verify=check_foreign_keys)
    joined = table.read()
    for key, dimension in dimensions.items():
        joined = joined.join(dimension.drop("patient_id"), key)
    return joined.select(
        *("encounter_id", "patient_id", "version_no", "gender", "state", "postal_code"),
        *(
            "facility_id",
            "org_name",
            "class_code",
            "type_code",
            "type_name",
            "admit_date",
        ),
        *("los_hours", "is_readmission"),
    )

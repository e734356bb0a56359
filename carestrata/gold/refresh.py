"""Incremental refresh of readmission flags and the encounter mart.

A changed encounter can alter the readmission flag of another one in any month, but only for its old
or its new patient. So only those patients' timelines are reread, only changed rows are written, and
only the month partitions containing such rows are re-aggregated.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from carestrata.gold.encounters import SUMMARY_SCHEMA, summarise, with_month
from carestrata.gold.readmissions import with_readmission_flag
from carestrata.operators.joins import union_all
from carestrata.operators.merges import refresh_partitions, rewrite
from carestrata.operators.versions import get_latest_records, filter_newer_versions
from carestrata.silver.flatten import get_version_order
from carestrata.sources.schemas import ENCOUNTER
from carestrata.sources.tables import Table
from carestrata.sources.workspace import cached, sized

log = logging.getLogger(__name__)

_SUMMARY_INPUT_COLUMNS = (
    "encounter_id",
    "patient_id",
    "class_code",
    "facility_name",
    "admit_ts",
    "discharge_ts",
)


def _get_affected_timelines(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the changed encounters plus all other encounters of their old and new patients.

    The ``held`` column contains an encounter's current month partition, and is null for inserts.
    """
    patients = changes.select("patient_id").union(changes.select("replaced.patient_id"))
    unchanged = existing.join(patients, "patient_id", "left_semi")
    unchanged = unchanged.join(
        changes.select(ENCOUNTER.key), ENCOUNTER.key, "left_anti"
    )
    old_partition = when(col("replaced").isNotNull(), struct("replaced.year_month"))
    changed = changes.withColumn("held", old_partition).drop("replaced")
    return union_all([unchanged.withColumn("held", struct("year_month")), changed])


def upsert_flagged(
    table: Table,
    incoming: DataFrame,
    derived_cols: Sequence[str] = (),
    afresh: bool = False,
) -> int:
    """Upsert encounter versions into a month-partitioned table, recomputing ``is_readmission``.

    ``derived_cols`` lists additional ``with_readmission_flag`` columns to maintain. Versions may
    arrive out of order or more than once. If ``afresh`` is set, they overwrite the whole table.
    """
    key = ENCOUNTER.key
    order = get_version_order(incoming)
    computed_cols = ["is_readmission", *derived_cols]
    columns = [*incoming.columns, *computed_cols, "year_month"]
    latest = get_latest_records(incoming, [key], order)
    if afresh or table.is_empty():
        return table.replace(with_month(with_readmission_flag(latest)).select(*columns))
    existing = table.read()
    matched = existing.join(latest.select(key), key, "left_semi")
    with (
        sized(latest),
        sized(
            filter_newer_versions(
                latest, matched, key, order, "patient_id", "year_month"
            )
        ) as changes,
        cached(_get_affected_timelines(existing, changes)) as timelines,
    ):
        before = timelines.select(
            *incoming.columns, "held", struct(*computed_cols).alias("before")
        )
        changed = with_readmission_flag(before).where(
            struct(*computed_cols) != col("before")
        )
        with cached(with_month(changed).select(*columns, "held")) as upserts:
            replaced = upserts.where(col("held").isNotNull()).select(key, "held.*")
            return rewrite(table, key, replaced, upserts.drop("held"))


class IncrementalSummary:
    """An incrementally maintained encounter mart in ``mart_dir``.

    The flagged encounters it aggregates are stored under ``state``, or ``mart_dir`` by default.
    """

    def __init__(self, spark: SparkSession, mart_dir: str, state: str | None = None):
        self.flagged = Table(
            spark, f"{state or mart_dir}/flagged_encounters", "year_month"
        )
        self.mart = Table(spark, f"{mart_dir}/encounter_summary", "year_month")
        self.mart.create(StructType.fromDDL(SUMMARY_SCHEMA))

    def take_in(
        self, incoming: DataFrame, is_included: Column, afresh: bool = False
    ) -> int:
        """Upsert encounter versions, possibly out of order or replayed, without updating the mart.

        A version for which ``is_included`` is false still supersedes older ones, but is excluded
        from the mart and from its patient's timeline.
        """
        incoming = incoming.withColumn("counts", is_included)
        incoming = incoming.withColumn(
            "patient_id", when(col("counts"), col("patient_id"))
        )
        columns = [*_SUMMARY_INPUT_COLUMNS, "counts", *get_version_order(incoming)]
        return upsert_flagged(
            self.flagged, incoming.select(*columns), ["los_hours"], afresh
        )

    def refresh(self) -> set[str | None]:
        """Overwrite the mart partitions changed since the last refresh and return their months."""
        months = refresh_partitions(
            self.mart, self.flagged, lambda flagged: summarise(flagged.where("counts"))
        )
        log.info("refreshed %d months of %s", len(months), self.mart.path)
        return months

    def apply(self, incoming: DataFrame) -> set[str | None]:
        """Upsert encounter versions with no exclusions, then refresh the mart."""
        self.take_in(incoming, lit(True))
        return self.refresh()

"""Daily incremental run: process only new files through bronze, silver, the quality gate and gold.

A full run reads and rewrites the entire history, which is too expensive to do daily on a large
lake. This run appends to bronze and silver, and overwrites only the changed months of the encounter
mart. The result matches a full run with quarantine over the first delivery of each line.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, concat, row_number, unhex

from carestrata.bronze.append import unseen
from carestrata.bronze.evolution import with_new_fields
from carestrata.bronze.ingest import decrypt_bronze, to_bronze
from carestrata.bronze.stored import exclude_loads
from carestrata.functions.times import utc_date
from carestrata.gold.layer import MARTS
from carestrata.lake import Lake, passes_checks
from carestrata.operators.versions import filter_newer_versions
from carestrata.plans.run_log import BLOCKED, WRITTEN, Outcome, RunLog
from carestrata.privacy.encryption import decrypt_silver_patients
from carestrata.privacy.raw_lines import protect_lines
from carestrata.privacy.secrets import secret_column
from carestrata.quality.production import Gate
from carestrata.quality.suites import build_suite
from carestrata.silver.flatten import DELIVERY_ORDER, content_key, get_current_versions
from carestrata.sources.files import Folder
from carestrata.sources.ndjson import stream_lines
from carestrata.sources.schemas import (
    RESOURCES_BY_TABLE,
    ENCOUNTER,
    PATIENT,
    RESOURCES,
    Resource,
)
from carestrata.sources.tables import CommitMarkers
from carestrata.sources.workspace import cached, sized
from carestrata.streaming.runner import catch_up

log = logging.getLogger(__name__)

# The step that maintains the readmission flags used by the encounter mart.
_FLAGGED_ENCOUNTERS_TABLE = "flagged_encounters"


def _line_key(lake: Lake) -> Column:
    """Hash the raw line. Encrypted lakes use a keyed hash to prevent dictionary attacks."""
    line_hash = unhex(content_key("_raw"))
    if lake.key:
        return unhex(
            content_key(concat(secret_column(lake.spark, lake.key), line_hash))
        )
    return line_hash


def ingest_new_lines(
    lake: Lake, lines_df: DataFrame, resource: Resource, marks: CommitMarkers
) -> int:
    """Append one resource type's new lines to bronze, keeping the first delivery of each.

    New top-level source fields are added as string columns, unless the lake is encrypted.
    """
    bronze_table = lake.table("bronze", resource.table, "ingest_date")
    if bronze_table.has_reached(marks):
        return bronze_table.read_last_write().count()
    lines_df = lines_df.where(col("_resource_type") == resource.label)
    if not lake.key:
        lines_df = with_new_fields(lines_df, [*resource.schema.names, "ingest_date"])
    dedup_window = Window.partitionBy("_line_key").orderBy(
        "_delivered_at", "_source_file", "_batch_id"
    )
    lines_df = lines_df.withColumn("_line_key", _line_key(lake))
    deduped_df = (
        lines_df.withColumn("_copy", row_number().over(dedup_window))
        .where("_copy = 1")
        .drop("_copy")
    )
    with unseen(bronze_table, deduped_df, ["_line_key"]) as new_lines_df:
        bronze_df = to_bronze(new_lines_df, resource, lake.key)
        bronze_df = bronze_df.withColumn("ingest_date", utc_date("_ingest_timestamp"))
        return bronze_table.append(bronze_df, marks=marks, arranged=True)


def _store_unrecognised_lines(
    lake: Lake, lines_df: DataFrame, marks: CommitMarkers
) -> None:
    """Store lines of unknown resource type rather than skip them, as files are read only once."""
    is_known = col("_resource_type").isin([resource.label for resource in RESOURCES])
    table = lake.table("bronze", "other_lines")
    unknown_df = lines_df.where(~is_known.eqNullSafe(True))
    if not unknown_df.isEmpty():
        count = table.append(
            protect_lines(unknown_df, lake.key) if lake.key else unknown_df, marks=marks
        )
        log.warning("%d lines are in files of no known kind; see %s", count, table.path)


@dataclass(frozen=True)
class DailyRun:
    """Incremental update of the quality gate's lake as deliveries arrive in a source folder.

    A current version that fails a check is quarantined, and the lake's state prevents older
    versions from reappearing. Quality suites read the silver rows changed since the last
    compaction. Cross-table checks scan full tables; if one blocks gold, gold catches up once the
    check passes.
    """

    source: str
    gate: Gate

    def update(self, **source_options: str) -> RunLog:
        """Process files that arrived since the last call, and any that it left unfinished."""
        lake, run_logs = self.gate.lake, {}
        lake.check_key()
        for layer in ("state", "quarantine"):
            Folder(lake.spark, lake.path).create(layer)
        summary = lake.running_summary()

        def get_run_log(marks: CommitMarkers) -> RunLog:
            run_id = f"increment-{marks.get('increment', 0):06d}"
            return run_logs.setdefault(
                run_id, RunLog(lake.spark, f"{lake.path}/run_log", run_id)
            )

        def process_batch(lines_df: DataFrame, marks: CommitMarkers) -> None:
            def ingest_bronze(table: str) -> Outcome:
                return Outcome(
                    WRITTEN,
                    ingest_new_lines(lake, lines_df, RESOURCES_BY_TABLE[table], marks),
                )

            with cached(lines_df):
                _store_unrecognised_lines(lake, lines_df, marks)
                get_run_log(marks).layer("bronze", RESOURCES_BY_TABLE, ingest_bronze)
            get_run_log(marks).layer(
                "silver", [*RESOURCES_BY_TABLE, _FLAGGED_ENCOUNTERS_TABLE], self._merge
            )

        def refresh_gold(mart: str) -> Outcome:
            if run_log.failed_tables:
                return Outcome(BLOCKED)
            if mart != "encounter_summary":
                # Ages depend on the as-of date, so demographics are fully recomputed.
                return Outcome(WRITTEN, lake.build_mart(mart, self.gate.as_of))
            refreshed_months = summary.refresh()
            return Outcome(WRITTEN, summary.mart.read(refreshed_months).count())

        catch_up(
            stream_lines(lake.spark, self.source, **source_options),
            lake.path,
            process_batch,
        )
        run_log = get_run_log(
            committed_marks := lake.table("bronze", PATIENT.table).version().marks
        )
        if committed_marks:
            options = {"as_of": self.gate.as_of, "checks": self.gate.blocking}
            run_log.layer("quality", self.gate.blocking, self._check, **options)
            run_log.layer("gold", MARTS, refresh_gold, **options)
        return run_log

    def _merge(self, table: str) -> Outcome:
        """Merge the latest bronze write, which belongs to this increment even on a retry."""
        lake = self.gate.lake
        as_of = self.gate.as_of
        resource = RESOURCES_BY_TABLE.get(table, ENCOUNTER)
        bronze_df = decrypt_bronze(
            lake.table("bronze", resource.table).read_last_write(), resource, lake.key
        )
        latest_df = get_current_versions(
            exclude_loads(bronze_df, lake.withdrawn_loads), resource
        )
        if table == _FLAGGED_ENCOUNTERS_TABLE:
            rows_written = lake.running_summary().take_in(
                latest_df, passes_checks(resource, as_of)
            )
            return Outcome(WRITTEN, rows_written)
        state_table = lake.keyed("state", resource)
        state_table.base.create(latest_df.select(resource.key, *DELIVERY_ORDER).schema)
        upserts_df = filter_newer_versions(
            latest_df, state_table.read(latest_df), resource.key, DELIVERY_ORDER
        )
        with sized(latest_df), sized(upserts_df):
            return Outcome(
                WRITTEN, *lake.amend_silver(resource, upserts_df, upserts_df, as_of)
            )

    def _check(self, name: str) -> Outcome:
        if name not in RESOURCES_BY_TABLE:
            return Outcome.of(self.gate.verdict(name))
        lake = self.gate.lake
        resource = RESOURCES_BY_TABLE[name]
        recent_df = decrypt_silver_patients(
            lake.keyed("silver", resource).read_recent(), lake.key
        )
        result = build_suite(resource, self.gate.as_of).check(recent_df)
        result.report()
        return Outcome.of(result)

"""Streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from carestrata import cli
from carestrata.sources.keyed import read_table
from carestrata.sources.schemas import OBSERVATION
from carestrata.sources.tables import Table, Version
from carestrata.specs import spec_sql
from carestrata.streaming.marts import summarise_daily_vitals
from carestrata.streaming.runner import stream_landed
from tests.compare import run_sql, collect_sorted_values
from tests.records import (
    make_landed_table,
    observation,
    patient,
    write_edge_case_feed,
    write_source,
)

# Maps each job to its main output table and the SQL spec that defines the expected result.
OUTPUTS = {
    "patients": ("patients", "stream_patient_upsert"),
    "observations": ("observations", "stream_silver_observations"),
    "encounter-summary": ("encounter_summary", "stream_encounter_summary"),
    "daily-vitals": ("daily_vitals", "stream_daily_vitals"),
    "vital-alerts": ("alerts", "stream_vital_alerts"),
    "readmission-alerts": ("alerts", "stream_readmission_alerts"),
    "load-quality": ("verdicts", "stream_quality_monitor"),
    "unregistered-patients": ("unregistered_patients", "stream_unregistered_patients"),
}


def _write_micro_batch(feed: str, inbox: Path, job: str, batch_index: int) -> None:
    """Write a third of a job's input to its inbox, shuffled unless the job needs ingest order."""
    for resource in cli.STREAMS[job].inputs:
        rows = pq.read_table(f"{feed}/landed_{resource.table}.parquet")
        if job == "daily-vitals":
            rows = rows.sort_by("_ingest_timestamp")
        else:
            rows = rows.take(random.Random(2).sample(range(len(rows)), len(rows)))
        (inbox / resource.table).mkdir(parents=True, exist_ok=True)
        batch = rows[len(rows) * batch_index // 3 : len(rows) * (batch_index + 1) // 3]
        pq.write_table(batch, inbox / resource.table / f"{batch_index}.parquet")


@pytest.fixture(scope="module")
def feed(tmp_path_factory) -> str:
    return write_edge_case_feed(tmp_path_factory.mktemp("feed"), seed=2)


@pytest.fixture(scope="module")
def interrupted(spark, feed, tmp_path_factory) -> dict[str, tuple[Path, int]]:
    """Run each job with injected failures and return its store path and restart count.

    In its second micro-batch, a job fails once just before and once just after each table commit.
    """
    root = tmp_path_factory.mktemp("streams")
    original_publish = Table._publish
    failing_stores, injected_failures = set(), set()

    def fail_once(table: Table, phase: str) -> None:
        failures_enabled = not failing_stores.isdisjoint(Path(table.path).parents)
        if failures_enabled and (table.path, phase) not in injected_failures:
            injected_failures.add((table.path, phase))
            raise RuntimeError("the job was stopped")

    def publish_with_failures(table: Table, version: Version) -> None:
        fail_once(table, "before")
        original_publish(table, version)
        fail_once(table, "after")

    def run_with_restarts(command: list[str]) -> int:
        try:
            return cli.main(command)
        except StreamingQueryException as error:
            assert "the job was stopped" in str(error)
        return 1 + run_with_restarts(command)

    def run_job(job: str) -> tuple[Path, int]:
        inbox = root / job / "inbox"
        store = root / job / "store"
        restarts = 0
        command = ["stream", job, f"--inbox={inbox}", f"--store={store}"]
        for batch_index in range(3):
            _write_micro_batch(feed, inbox, job, batch_index)
            restarts += run_with_restarts(
                [*command, f"--ranges={feed}/vital_ranges.parquet"]
            )
            failing_stores.add(store)
        return store, restarts

    with patch.object(
        Table, "_publish", publish_with_failures
    ), ThreadPoolExecutor() as pool:
        return dict(zip(OUTPUTS, pool.map(run_job, OUTPUTS)))


def test_invalid_observations_are_quarantined_once_with_failed_checks(
    spark, feed, interrupted
):
    store, _ = interrupted["observations"]
    reasons = collect_sorted_values(
        read_table(spark, f"{store}/quarantine"), "failed_checks"
    )
    expected = run_sql(spec_sql("stream_quality_monitor"), feed)[1]
    check_to_column = {
        "observation_id_not_null": "missing_id",
        "patient_id_not_null": "missing_patient",
        "status_allowed": "invalid_status",
    }
    for check, column in check_to_column.items():
        assert sum(check in failed for (failed,) in reasons) == sum(
            row[column] for row in expected
        )


def test_bronze_ingests_each_file_exactly_once_regardless_of_age(
    spark, tmp_path, stop_before_publishing
):
    inbox = tmp_path / "encounters-and-more"
    command = ["stream", "bronze", f"--inbox={inbox}", f"--store={tmp_path}/store"]
    write_source(inbox / "batch_id=1", [patient("p1")] * 2)
    cli.main(command)
    late_batch_dir = write_source(inbox / "batch_id=2", [patient("p1")])
    os.utime(f"{late_batch_dir}/patients.ndjson", (1_000_000_000, 1_000_000_000))
    with stop_before_publishing("lines"):
        cli.main(command)
    for _ in range(2):
        cli.main(command)
    lines_df = read_table(spark, f"{tmp_path}/store/lines")
    assert collect_sorted_values(lines_df, "_batch_id") == [(1,), (1,), (2,)]
    sources = set(collect_sorted_values(lines_df, "_resource_type", "_source_file"))
    assert sources == {("Patient", "patients.ndjson")}


def test_daily_vitals_evicts_state_for_closed_windows(spark, tmp_path):
    inbox = tmp_path / "inbox"
    store = str(tmp_path / "store")
    inbox.mkdir()
    event_dates = {
        "old": "2024-01-01",
        "new": "2024-06-01",
        "just-in-time": "2024-05-02",
    }
    for name, day in event_dates.items():
        landed_at = "2024-01-02" if name == "old" else "2024-06-01"
        batch = make_landed_table(
            OBSERVATION, [observation(name, "p1", day)], at=landed_at
        )
        pq.write_table(batch, inbox / f"{name}.parquet")
        daily_vitals = summarise_daily_vitals(
            stream_landed(spark, str(inbox), OBSERVATION), store
        )
    stored_dates = {
        day for (day,) in collect_sorted_values(daily_vitals.read(), "reading_date")
    }
    assert stored_dates == set(map(date.fromisoformat, event_dates.values()))
    operators = collect_sorted_values(
        spark.read.load(f"{store}/progress", "state-metadata"), "operatorId"
    )
    assert operators
    for (operator,) in operators:
        assert (
            spark.read.load(
                f"{store}/progress", "statestore", operatorId=operator
            ).count()
            == 2
        )

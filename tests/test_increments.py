"""Tests that small incremental loads write few rows and do not shuffle the target table."""

from collections.abc import Callable
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, floor, lit, md5, timestamp_seconds

from carestrata.bronze.append import insert_new_lines
from carestrata.gold.refresh import upsert_flagged
from carestrata.operators.merges import append_newer, upsert_newer
from carestrata.session import configure
from carestrata.silver.flatten import get_silver_column_names
from carestrata.silver.upserts import merge_patients
from carestrata.sources.keyed import KeyedTable
from carestrata.sources.schemas import PATIENT
from carestrata.sources.tables import Table

STORED, CHANGED = 30_000, 40


@pytest.fixture(scope="module")
def session(spark) -> SparkSession:
    """Return a session whose broadcast join threshold is below the size of the target tables."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    return session


def _count_shuffled_rows(session: SparkSession, action: Callable[[], object]) -> int:
    sc, job_group = session.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def _make_keyed_df(session: SparkSession, rows: int, key: str, **columns) -> DataFrame:
    keyed_df = session.range(rows).withColumn(key, md5(F.bin("id")))
    return keyed_df.withColumns(
        {name: lit(value) for name, value in columns.items()}
    ).drop("id")


def test_patient_merge_writes_only_changed_rows(session, tmp_path):
    def make_patients_df(row_count: int, fill_value: str) -> DataFrame:
        fields = dict.fromkeys(get_silver_column_names(PATIENT)[1:], fill_value)
        return _make_keyed_df(session, row_count, PATIENT.key, **fields)

    table = KeyedTable(session, str(tmp_path))
    table.replace(make_patients_df(STORED, "a"))
    for merge in (
        lambda: merge_patients(table, make_patients_df(CHANGED, "b")),
        lambda: append_newer(table, make_patients_df(CHANGED, "c"), ["city"]),
    ):
        assert _count_shuffled_rows(session, merge) < 10 * CHANGED
        assert table.changes.read_last_write().count() == CHANGED
    assert table.base.version().number == 1
    city_counts = dict(table.read().groupBy("city").count().collect())
    assert city_counts == {"a": STORED - CHANGED, "c": CHANGED}


@pytest.mark.parametrize("kind", ["lines", "versions", "flags"])
def test_small_incremental_load_does_not_shuffle_target_table(session, tmp_path, kind):
    table = Table(session, str(tmp_path), None if kind == "lines" else "year_month")

    def load_batch(rows: int, batch_id: int) -> int:
        if kind == "lines":
            audit_columns = {
                "_resource_type": "Patient",
                "_batch_id": batch_id,
                "_source_file": "a",
            }
            return insert_new_lines(
                table, _make_keyed_df(session, rows, "_raw", **audit_columns)
            )
        timestamps = dict.fromkeys(
            ["admit_ts", "discharge_ts"], timestamp_seconds(col("id") * 300)
        )
        order_columns = {"_ingest_timestamp": batch_id, "_row_id": col("id")}
        patient_id = md5(F.bin(floor(col("id") / 3)))
        encounters_df = _make_keyed_df(
            session,
            rows,
            "encounter_id",
            patient_id=patient_id,
            **timestamps,
            **order_columns,
        )
        if kind == "flags":
            return upsert_flagged(table, encounters_df)
        updates_df = encounters_df.withColumn(
            "year_month", date_format("admit_ts", "yyyy-MM")
        )
        return upsert_newer(table, updates_df, "encounter_id", list(order_columns))

    load_batch(STORED, 1)
    assert (
        0 < _count_shuffled_rows(session, lambda: load_batch(CHANGED, 2)) < 20 * CHANGED
    )
    assert table.read().count() == STORED

"""Peak memory per task stays bounded as table size grows."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    rpad,
    timestamp_seconds,
    to_date,
    when,
)

from carestrata.bronze import compaction, queries
from carestrata.session import configure
from carestrata.sources.schemas import OBSERVATION, PATIENT
from carestrata.sources.tables import Table
from carestrata.streaming import monitors
from carestrata.streaming.replay import Replay
from tests.compare import collect_sorted_values
from tests.records import landed, observation, patient

ROW_BYTES = 4_000


def _measure_peak_task_memory(
    spark: SparkSession, action: Callable[[], object], every_task: bool = False
) -> int:
    """Run ``action`` and return the highest peak execution memory of any task, in bytes.

    Execution memory covers sorts, joins and aggregations. By default, only stages that write
    output are measured; ``every_task`` also includes tasks that only shuffle or cache rows.
    """
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stage_ids = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    stages = [
        s
        for s in map(store.lastStageAttempt, stage_ids)
        if every_task or s.outputRecords()
    ]
    task_seqs = (
        store.taskList(s.stageId(), s.attemptId(), s.numTasks()) for s in stages
    )
    tasks = (
        task_seq.apply(i) for task_seq in task_seqs for i in range(task_seq.size())
    )
    return max(task.taskMetrics().get().peakExecutionMemory() for task in tasks)


def _make_wide_df(spark: SparkSession, num_rows: int, days: int) -> DataFrame:
    """Build wide rows from one source file, skewed so at least half land on the first day."""
    row_id = col("id")
    day = when(row_id < num_rows / 2, 0).otherwise(row_id % days)
    return spark.range(num_rows, numPartitions=2).select(
        row_id.alias("_row_id"),
        rpad(F.bin(row_id), ROW_BYTES, "x").alias("text"),
        lit("observations.ndjson").alias("_source_file"),
        timestamp_seconds(day * 86_400).alias("_ingest_timestamp"),
    )


def test_compaction_uses_bounded_task_memory(spark, tmp_path):
    table = Table(spark, str(tmp_path), "day")
    df = _make_wide_df(spark, 4_000, days=2).withColumn(
        "day", to_date("_ingest_timestamp")
    )
    for _ in range(2):
        table.append(df)
    assert (
        _measure_peak_task_memory(spark, lambda: compaction.compact(table))
        < 500 * ROW_BYTES
    )
    assert (len(table.read().inputFiles()), table.read().count()) == (2, 8_000)


def test_write_parallelism_scales_with_table_size(spark, tmp_path):
    num_rows = 3_000 * spark.sparkContext.defaultParallelism
    reports = []
    _make_wide_df(spark, num_rows, days=4).write.parquet(
        f"{tmp_path}/landed_observations.parquet"
    )

    def write_and_compact() -> None:
        reports.append(queries.bronze_compaction(spark, str(tmp_path), loader_rows=400))

    assert _measure_peak_task_memory(spark, write_and_compact) < 2_000 * ROW_BYTES
    daily_stats = collect_sorted_values(
        reports[0], "row_count", "distinct_row_ids", "files_before", "files_after"
    )
    assert sum(count for count, *_ in daily_stats) == num_rows
    assert all(
        count == ids and before > after == 1
        for count, ids, before, after in daily_stats
    )


def _replay(
    spark: SparkSession, **tables: DataFrame
) -> tuple[int, dict[str, list[list[int]]]]:
    """Return the peak task memory of staging a replay and each inbox's row IDs after each batch."""
    replays = []
    delivered_ids = {name: [] for name in tables}
    peak_memory = _measure_peak_task_memory(
        spark, lambda: replays.append(Replay.of_landed(tables))
    )
    for _ in replays[0]:
        for name, df in tables.items():
            reader = spark.read.schema(df.schema).option("recursiveFileLookup", "true")
            ids = collect_sorted_values(
                reader.parquet(replays[0].inbox(name)), "_row_id"
            )
            delivered_ids[name].append(sorted(row_id for (row_id,) in ids))
    return peak_memory, delivered_ids


def test_replay_delivers_rows_in_ingest_order_with_bounded_memory(spark):
    peak_memory, delivered_ids = _replay(
        spark, observations=_make_wide_df(spark, 4_000, days=4)
    )
    assert peak_memory < 500 * ROW_BYTES
    assert delivered_ids["observations"] == [
        [row for row in range(4_000) if row < 2_000 or row % 4 <= day]
        for day in (1, 2, 3)
    ]


def test_replay_delivers_single_large_load_once_with_bounded_memory(spark):
    peak_memory, delivered_ids = _replay(
        spark, observations=_make_wide_df(spark, 4_000, days=1)
    )
    assert peak_memory < 500 * ROW_BYTES
    assert delivered_ids["observations"] == [list(range(4_000))] * 3


def test_replay_shares_batch_boundaries_across_tables_with_bounded_memory(spark):
    observations = _make_wide_df(spark, 4_000, days=10)
    patients = _make_wide_df(spark, 4_000, days=4)
    peak_memory, delivered_ids = _replay(
        spark, observations=observations, patients=patients
    )
    assert peak_memory < 500 * ROW_BYTES
    assert [len(ids) for ids in delivered_ids["observations"]] == [2_800, 3_400, 4_000]
    assert delivered_ids["patients"] == [list(range(4_000))] * 3


def test_unregistered_patient_tracking_handles_key_skew_with_bounded_memory(
    spark, tmp_path, monkeypatch
):
    session = configure(spark.newSession())
    count = 200_000
    # Disable automatic broadcast joins and partition coalescing to get a large-table query plan.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # A streaming query uses its own job group, so call the sink directly to measure its tasks.
    monkeypatch.setattr(monitors, "catch_up", lambda df, _, sink: sink(df, {}))

    def make_observations(patient_id: str, num_rows: int) -> DataFrame:
        template_df = landed(
            session, OBSERVATION, observation("o1", patient_id, "2024-01-01")
        )
        row_ids_df = session.range(num_rows, numPartitions=8).toDF("_row_id")
        replicated_df = row_ids_df.crossJoin(broadcast(template_df.drop("_row_id")))
        return replicated_df.withColumn(
            "_ingest_timestamp", timestamp_seconds("_row_id")
        )

    patient_df = landed(session, PATIENT, patient("shared"), at="1970-01-02")
    skewed_df = (
        make_observations("shared", count)
        .union(make_observations("shared", 100))
        .union(make_observations("rare", 3))
    )
    snapshots = []

    def process_batches() -> None:
        for batch in (
            (skewed_df, patient_df.limit(0)),
            (make_observations("shared", 10), patient_df),
        ):
            result_df = monitors.track_unregistered(*batch, str(tmp_path)).read()
            snapshots.append(
                collect_sorted_values(result_df, "patient_id", "early_rows", "status")
            )

    peak_memory = _measure_peak_task_memory(session, process_batches, every_task=True)
    assert snapshots == [
        [("rare", 3, "waiting"), ("shared", count, "waiting")],
        [("rare", 3, "waiting"), ("shared", 86_400, "resolved")],
    ]
    assert peak_memory < 100 * count

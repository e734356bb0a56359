"""Bronze jobs that read tables from a data directory and write to the work directory."""

from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    floor,
    input_file_name,
    lit,
    monotonically_increasing_id,
    pmod,
)

from carestrata.bronze import append, compaction, drift, evolution, ingest, quarantine
from carestrata.feed import Feed
from carestrata.functions.times import utc_date
from carestrata.operators.joins import join_null_safe
from carestrata.session import create_small_dataframe
from carestrata.sources.ndjson import read_archived_lines
from carestrata.sources.schemas import (
    ENCOUNTER,
    OBSERVATION,
    PATIENT,
    RESOURCES,
    Resource,
)
from carestrata.sources.tables import Table
from carestrata.sources.workspace import new_work_path

# Number of write tasks that share each source file block. Each task writes its own file.
_WRITE_TASKS = 3
# Each write task sorts by date in memory, so larger tables get more tasks of about this size.
_ROWS_PER_WRITE_TASK = 250_000


def _ingest_and_read(feed: Feed, resource: Resource) -> DataFrame:
    table = Table.scratch(feed.spark, f"bronze-{resource.table}")
    ingest.ingest(feed.unpacked_deliveries(resource), resource, table)
    return table.read().drop(*ingest.DELIVERY_COLUMNS)


def bronze_ingest_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the Patient source files and return the bronze table."""
    return _ingest_and_read(Feed(spark, data_dir), PATIENT)


def bronze_ingest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the Observation source files and return the bronze table."""
    return _ingest_and_read(Feed(spark, data_dir), OBSERVATION)


def bronze_ingest_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the Encounter source files and return the bronze table."""
    return _ingest_and_read(Feed(spark, data_dir), ENCOUNTER)


def bronze_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all source files and return row counts per file."""
    source = Feed(spark, data_dir).unpacked_deliveries(*RESOURCES)
    return ingest.run(spark, source, new_work_path(spark, "bronze"))


def bronze_append_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every batch, replay the last one, and return the append-only table of raw lines."""
    lines = read_archived_lines(Feed(spark, data_dir).archive)
    table = Table.scratch(spark, "lines")
    batch = lines.limit(0)
    for _, batch in append.deliveries(lines):
        append.insert_new_lines(table, batch)
    append.insert_new_lines(table, batch)
    return table.read()


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch to the landed observations and return fill counts for the new columns."""
    feed = Feed(spark, data_dir)
    table = Table.scratch(spark, "bronze-observations")
    table.replace(feed.landed_in_full(OBSERVATION))
    new_columns = []
    for batch_id, lines in append.deliveries(
        read_archived_lines(feed.archive, OBSERVATION)
    ):
        new_columns += evolution.append_delivery(table, batch_id, lines)
    return evolution.get_column_fill_rates(table.read(), new_columns)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON paths and types in the source data, flagging additions and type conflicts."""
    return drift.build_drift_report(read_archived_lines(Feed(spark, data_dir).archive))


def export_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid source lines and return them with a rejection reason for the sender."""
    table = Table.scratch(spark, "quarantined-lines")
    quarantine.quarantine(Feed(spark, data_dir).archive, table)
    return table.read()


def _repartition_by_ingest_date(landed: DataFrame, loader_rows: int) -> DataFrame:
    """Add ``ingest_date`` and repartition, giving each date a task range sized by its row count."""
    spark = landed.sparkSession
    df = landed.withColumn("ingest_date", utc_date("_ingest_timestamp"))
    min_tasks = max(spark.sparkContext.defaultParallelism, _WRITE_TASKS)
    task_ranges = []
    total_rows = 0
    for day, count in df.groupBy("ingest_date").count().collect():
        task_ranges.append(
            (day, total_rows // loader_rows, max(min_tasks, ceil(count / loader_rows)))
        )
        total_rows += count
    task_ranges = create_small_dataframe(
        spark, task_ranges, "ingest_date date, _first_task int, _tasks int"
    )
    num_tasks = max(min_tasks, ceil(total_rows / loader_rows))

    block_hash = F.hash(
        "_source_file", "_metadata.file_path", "_metadata.file_block_start"
    )
    # The ID's low 33 bits are the row index in a task. Use it to spread large blocks more widely.
    chunk_index = floor(monotonically_increasing_id() % 2**33 / loader_rows)
    loader_id = (
        block_hash.cast("bigint")
        + chunk_index * _WRITE_TASKS
        + pmod("_row_id", lit(_WRITE_TASKS))
    )
    joined = join_null_safe(
        df.withColumn("_loader", loader_id), broadcast(task_ranges), ["ingest_date"]
    )
    partition_id = ((col("_first_task") + pmod("_loader", "_tasks")) % num_tasks).cast(
        "int"
    )
    return joined.repartitionById(num_tasks, partition_id).drop(
        "_loader", "_first_task", "_tasks"
    )


def bronze_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    target_bytes: int = compaction.TARGET_FILE_BYTES,
    loader_rows: int = _ROWS_PER_WRITE_TASK,
) -> DataFrame:
    """Simulate parallel loaders writing observations by ingest date, then compact each partition."""
    landed = Feed(spark, data_dir).landed_in_full(OBSERVATION)
    table = Table.scratch(spark, "bronze-observations", "ingest_date")
    table.replace(_repartition_by_ingest_date(landed, loader_rows), arranged=True)

    old_layouts = compaction.compact(table, target_bytes)
    old_file_counts = [
        (date.fromisoformat(day), layout.files) for day, layout in old_layouts.items()
    ]
    stats_before = create_small_dataframe(
        spark, old_file_counts, "ingest_date date, files_before bigint"
    )
    df = table.read()
    id_counts = df.groupBy("ingest_date").agg(
        count_distinct("_row_id").alias("distinct_row_ids")
    )
    file_path = input_file_name().alias("file_path")
    rows_per_file = df.groupBy("ingest_date", "_source_file", file_path).count()
    stats_after = rows_per_file.groupBy("ingest_date").agg(
        F.sum("count").alias("row_count"),
        count_distinct("_source_file").alias("source_files"),
        count_distinct("file_path").alias("files_after"),
    )
    report = stats_after.join(id_counts, "ingest_date").join(
        stats_before, "ingest_date", "left"
    )
    return report.select(
        "ingest_date",
        "row_count",
        "distinct_row_ids",
        "source_files",
        coalesce("files_before", "files_after").alias("files_before"),
        "files_after",
    )

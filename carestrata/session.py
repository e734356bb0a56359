"""Spark session configuration and execution helpers."""

import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

LIBRARY_DEFAULTS = {
    # Accept JSON objects with duplicate keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split join partitions skewed by a high-volume patient, even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow AQE to coalesce and split the partitions of cached plans.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Limit memory use: a batch of 10,000 long strings would be copied several times when sent to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_STREAMING = "org.apache.spark.sql.execution.streaming"

# RocksDB lets streaming state exceed the heap by using disk. Each micro-batch checkpoints only its changes.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Local file systems have fast listing, atomic renames and their own checksums. Spark's defaults
# target remote storage: they launch a job to list a few dozen directories and spawn about twenty
# processes per streaming state file.
LOCAL_DEFAULTS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

APPLICATION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across jobs and streaming micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library defaults to a session without overriding existing settings."""
    _apply_defaults(spark, LIBRARY_DEFAULTS)
    _apply_defaults(spark, LOCAL_DEFAULTS if is_local(spark) else CLUSTER_DEFAULTS)
    return spark


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Set cluster master and sizing via ``options`` or ``spark-submit``."""
    builder = SparkSession.builder.appName("carestrata")
    spark = builder.config(
        map={**APPLICATION_DEFAULTS, **(options or {})}
    ).getOrCreate()
    if is_local(spark):
        cores = spark.sparkContext.defaultParallelism
        _apply_defaults(spark, {"spark.sql.shuffle.partitions": str(cores)})
    return configure(spark)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int | None = None,
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows on the driver, such as a finished job's row counts."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def shipped(function: Callable) -> Callable:
    """Register a function's module for pickling by value, so executors don't need this package."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function

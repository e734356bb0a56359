"""The shared work folder, where intermediate results survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from carestrata.session import is_local
from carestrata.settings import WORK_FOLDER


@cache
def _get_process_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="carestrata-", ignore_cleanup_errors=True)


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the folder configured in ``spark.checkpoint.dir``.

    If no checkpoint folder is set, local mode uses a temporary folder that lasts as long as the
    process. A cluster has no such fallback, since its executors couldn't read the folder.
    """
    root = spark.conf.get(WORK_FOLDER, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError(f"set {WORK_FOLDER} to a folder that all executors share")
        root = Path(_get_process_temp_dir().name).as_uri()
    return f"{root.rstrip('/')}/{prefix}-{uuid4().hex}"


def materialise(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the work folder and read it back, truncating its lineage."""
    path = new_work_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise_with_metric(
    rows: DataFrame, prefix: str, metric: Column
) -> tuple[DataFrame, int]:
    """Like ``materialise``, but also return an aggregate metric observed during the write."""
    metrics = Observation()
    materialised_df = materialise(
        rows.observe(metrics, metric.alias("measure")), prefix
    )
    return materialised_df, metrics.get["measure"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame across actions and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def sized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but eager, so that Spark has size statistics when it plans a join.

    Spark can then broadcast a small DataFrame and avoid shuffling the large side of the join.
    """
    with cached(rows):
        rows.count()
        yield rows

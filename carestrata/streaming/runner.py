"""Helpers to read a folder as a stream and run a stream until all available input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from carestrata.sources.files import ALL_FILES_OPTIONS
from carestrata.sources.schemas import Resource
from carestrata.sources.tables import CommitMarkers

Sink = Callable[[DataFrame, CommitMarkers], object]


def stream_landed(
    spark: SparkSession, path: str, resource: Resource, **options: str
) -> DataFrame:
    """Stream a landed table's Parquet files, reading each file once as it arrives.

    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits micro-batch size.
    """
    reader = spark.readStream.schema(resource.landed_schema)
    return reader.options(**ALL_FILES_OPTIONS | options).parquet(path)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that has it. Requires update mode.

    ``dropDuplicates`` would send every copy of a row to one task; an aggregate combines them before
    the shuffle. ``current_timestamp`` is constant within a micro-batch and its retries, so a row is
    new if its first-seen and last-seen timestamps are equal.
    """
    grouped = stream.withColumn("_seen_at", current_timestamp()).groupBy(
        *stream.columns
    )
    is_new = (F.min("_seen_at") == F.max("_seen_at")).alias("_is_new")
    return grouped.agg(is_new).where("_is_new").drop("_is_new")


def catch_up(
    stream: DataFrame, store: str, sink: Sink, output_mode: str = "append"
) -> None:
    """Pass all input that has arrived since the last call to ``sink``, then stop.

    The checkpoint is stored in ``<store>/progress``. After a failure, Spark retries the last
    micro-batch with the same commit markers, so table writes that use them are idempotent. The sink
    of a stateful stream must consume all rows even on a retry, because that commits the state.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store}/progress")
        .foreachBatch(
            lambda batch_df, batch_id: sink(batch_df, {"increment": batch_id})
        )
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

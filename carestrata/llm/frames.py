"""Shared Spark helpers for the corpus operators.

A document table has an integer ``doc_id`` and a string ``text``; null text is treated as empty.
Operators that return their input rows pack them into a struct to avoid column name collisions.
"""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from carestrata.llm.texts import SLICE_BYTES, slice_texts

Built = TypeVar("Built")

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def doc_id(column: str = "doc_id") -> Column:
    return col(column).cast("bigint").alias("doc_id")


def text(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit("")).alias("text")


def digest(column: str = "text") -> Column:
    """Return the SHA-256 digest of a text column, for use as a join key."""
    return unhex(sha2(text(column), 256)).alias("digest")


def row_struct() -> Column:
    return struct("*").alias("row")


def unpack_row_struct(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing fields of the same name."""
    field_names = df.schema["row"].dataType.names
    conflicting_fields = [name for name in field_names if name.lower() in result_cols]
    if conflicting_fields:
        df = df.withColumn("row", col("row").dropFields(*conflicting_fields))
    return df.select("row.*", *result_cols)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``doc_id``, as a string, hashes to ``fold`` by CRC-32. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a getter that calls ``factory(*args)`` once per worker.

    The arguments must be plain data of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def _release_memory() -> None:
    """Release freed memory retained by the Arrow and NumPy allocators so peaks do not add up."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _release_memory_between_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch
        _release_memory()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Mapping]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield name-to-column mappings."""
    schema = DataType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply_with_schema(batches):
        for result in func(_release_memory_between_batches(batches)):
            yield pa.RecordBatch.from_pydict(result, arrow_schema)
        _release_memory()

    return df.mapInArrow(apply_with_schema, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Mapping],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must bound the group size."""
    schema = DataType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply_with_schema(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    return df.groupBy(*keys).applyInArrow(apply_with_schema, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to non-null texts in slices of bounded size."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        chunks = [
            func(texts[row_slice]).cast(arrow_type)
            for row_slice in slice_texts(texts, slice_bytes)
        ]
        _release_memory()
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(apply_in_slices, spark_type)

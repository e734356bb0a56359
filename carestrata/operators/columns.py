"""Helpers to avoid recomputing expensive column expressions and to parallelise their evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def prevent_filter_pushdown(value: Column) -> Column:
    """Return the value unchanged, wrapped in a generator that blocks predicate pushdown.

    Spark pushes a filter below a projection by inlining the expression of each referenced column,
    so an input line would be parsed again for every reference. Generators can't be inlined.
    """
    return explode(array(value))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Rebalance a newly read DataFrame if it has fewer partitions than there are cores.

    Compressed text can expand to a hundred times its size on disk. Large inputs are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance") if df.rdd.getNumPartitions() < parallelism else df

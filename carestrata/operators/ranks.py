"""Order statistics for groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, when

from carestrata.operators.timelines import Timeline, total


def rank_values(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank each distinct value within its group.

    ``counts`` has one row per group and non-null ``value``, with its ``count``. The result adds
    ``below``, the number of smaller values in the group, and ``size``, the group's total count.
    Spark's exact percentile would collect all distinct values of a group in one task's memory.
    """
    timeline = Timeline.of(counts, keys, ["value"], identity=[*keys, "value"])
    ranked_df = (
        timeline.before(below=total(col("count"))).after(above=total(col("count"))).rows
    )
    return ranked_df.withColumn(
        "size", col("below") + col("count") + col("above")
    ).drop("above")


def value_at_rank(rank: Column) -> Column:
    """Aggregate the output of ``rank_values`` to the group's value at a 1-based ascending rank."""
    contains_rank = (col("below") < rank) & (rank <= col("below") + col("count"))
    return F.max(when(contains_rank, col("value")))


def approximate_quantiles(value: Column | str, quantiles: Sequence[float]) -> Column:
    """Return an aggregate that estimates quantiles from a small sketch, within 0.05% rank error."""
    return percentile_approx(value, list(quantiles), 2_000)

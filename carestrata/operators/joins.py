"""Join and union helpers for DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from carestrata.operators.columns import prevent_filter_pushdown
from carestrata.settings import DEFAULT_SLICE_ROWS, SLICE_ROWS


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union named DataFrames, adding each one's name as the first column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality on the join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per key.

    AQE splits a skewed join partition across tasks, but only if both sides come directly from a
    shuffle. A table that was just deduplicated or aggregated by the join key isn't shuffled again,
    which silently disables the optimisation. Recomputing its join key forces the shuffle.
    """
    rekeyed_df = lookup_df.withColumn(keys[0], prevent_filter_pushdown(col(keys[0])))
    return df.join(rekeyed_df, list(keys), how)


def join_hot_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join to a lookup table with one row per key, without shuffling the rows of hot keys.

    Spark detects skewed partitions only by compressed size, and millions of narrow rows stay below
    the threshold. Keys with more than ``SLICE_ROWS`` rows use a broadcast join, which is safe since
    few keys can have that many. Both inputs are read repeatedly, so cache or materialise them.
    """
    threshold = int(df.sparkSession.conf.get(SLICE_ROWS, str(DEFAULT_SLICE_ROWS)))
    counts = df.groupBy(key).count().join(lookup_df, key, "left_semi")
    hot_keys = broadcast(counts.where(col("count") > threshold).select(key))
    hot_joined_df = df.join(broadcast(lookup_df.join(hot_keys, key, "left_semi")), key)
    return hot_joined_df.unionByName(
        df.join(hot_keys, key, "left_anti").join(lookup_df, key)
    )

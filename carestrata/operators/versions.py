"""Operators for ranking and selecting record versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, max_by, row_number, struct, when


def get_top_versions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key by descending ``order_by``, ranked from 1 in ``rank_col``.

    Spark applies the limit within each input task before the shuffle, so even a heavily skewed key
    contributes at most ``n`` rows per task.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    return df.withColumn(rank_col, row_number().over(newest_first)).where(
        col(rank_col) <= n
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with all of its columns."""
    return get_top_versions(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_value(
    value: Column | str, order_by: Sequence[str], among: Column | None = None
) -> Column:
    """Aggregate to the latest value by ``order_by``, optionally over rows matching ``among``."""
    sort_key = struct(*order_by)
    return max_by(value, sort_key if among is None else when(among, sort_key))


def filter_newer_versions(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    *extra_cols: str
) -> DataFrame:
    """Return the incoming rows (one per key) that are new or strictly newer than the existing row.

    Adds a ``replaced`` struct with the existing row's ``extra_cols``, which saves callers a second
    lookup. The struct is null for new keys.
    """
    existing_df = existing_df.select(
        key, struct(struct(*order_by).alias("order"), *extra_cols).alias("replaced")
    )
    is_newer = col("replaced").isNull() | (struct(*order_by) > col("replaced.order"))
    return (
        incoming_df.join(existing_df, key, "left")
        .where(is_newer)
        .select(*incoming_df.columns, "replaced")
    )

"""Outlier and hot key detection using bounded-memory sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from carestrata.operators.joins import join_skewed
from carestrata.operators.ranks import approximate_quantiles
from carestrata.quality.drift import MEASUREMENT_KEYS


def count_iqr_outliers(
    observations: DataFrame, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return each measurement's approximate quartiles and exact count of values outside the fences.

    The fences lie ``iqr_multiplier`` interquartile ranges beyond the quartiles. No predefined range
    is needed, so this also covers rare codes and misspelled units.
    """
    values = observations.select(*MEASUREMENT_KEYS, "value_numeric").dropna()
    approx_quartiles = approximate_quantiles("value_numeric", [0.25, 0.75])
    quartiles = values.groupBy(*MEASUREMENT_KEYS).agg(
        approx_quartiles.alias("quartiles")
    )
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    bounds = {
        "lower_quartile": q1,
        "upper_quartile": q3,
        "low_fence": q1 - iqr_multiplier * (q3 - q1),
        "high_fence": q3 + iqr_multiplier * (q3 - q1),
    }
    is_inlier = col("value_numeric").between(col("low_fence"), col("high_fence"))
    outlier_count = F.sum(when(is_inlier, 0).otherwise(col("count")))
    # Pre-aggregate equal values so that a very common measurement contributes few rows to the join.
    counts = values.groupBy(*values.columns).count()
    return (
        join_skewed(counts, quartiles.withColumns(bounds), MEASUREMENT_KEYS, "inner")
        .groupBy(*MEASUREMENT_KEYS, *bounds)
        .agg(F.sum("count").alias("value_count"), outlier_count.alias("outlier_count"))
        .select(*MEASUREMENT_KEYS, "value_count", *bounds, "outlier_count")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find values that make up at least ``min_share`` of a column's non-null rows, in one pass.

    Each task keeps a frequent-items sketch, so no keys are shuffled. The sketch error is well below
    ``min_share / 4``, so a cutoff of ``0.75 * min_share`` includes every frequent value and excludes
    any below ``min_share / 2``.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(20 / min_share)

    def summarise_column(name: str) -> Column:
        top_k_sql = f"approx_top_k({name}, {top_k}, {max_items_tracked}) FILTER (WHERE {name} IS NOT NULL)"
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("total_rows"),
            expr(top_k_sql).alias("top"),
        )

    summaries = df.agg(array(*map(summarise_column, columns)).alias("all")).select(
        inline("all")
    )
    candidates = summaries.select(
        "*", inline("top").alias("key_value", "estimated_rows")
    )
    frequent_df = candidates.where(
        col("estimated_rows") >= 0.75 * min_share * col("total_rows")
    )
    return frequent_df.select(
        "column_name", "key_value", "estimated_rows", "total_rows"
    )

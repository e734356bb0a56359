"""Drift monitoring for batch sizes, value distributions and late-arriving data."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    count_if,
    lag,
    lit,
    log,
    struct,
    try_divide,
    when,
    zip_with,
)

from carestrata.functions.times import (
    MICROS_PER_DAY,
    timestamp_literal,
    micros_between,
    year_month,
)
from carestrata.operators.joins import join_skewed, union_with_labels
from carestrata.operators.ranks import rank_values, value_at_rank
from carestrata.operators.versions import latest_value
from carestrata.quality.audits import union_tables
from carestrata.silver.flatten import EVENT_TIME_COLUMNS, INGESTION_ORDER, versions
from carestrata.sources.schemas import Resource
from carestrata.sources.workspace import materialise

MEASUREMENT_KEYS = ["loinc_code", "value_unit"]
NUM_BUCKETS = 10


def detect_load_size_drift(
    landed: Mapping[Resource, DataFrame], tolerance: float = 0.5
) -> DataFrame:
    """Compare each table's row count with the previous batch; a table absent from a batch counts 0."""
    table_names = [resource.table for resource in landed]
    per_batch = union_tables(landed, col("_batch_id").alias("batch_id")).groupBy(
        "batch_id"
    )
    wide_df = per_batch.agg(
        *(count_if(col("table_name") == name).alias(name) for name in table_names)
    )
    counts = wide_df.unpivot("batch_id", table_names, "table_name", "row_count")
    previous_count = lag("row_count").over(
        Window.partitionBy("table_name").orderBy("batch_id")
    )
    change = col("row_count") - previous_count
    return counts.select(
        "table_name",
        "batch_id",
        "row_count",
        previous_count.alias("previous_count"),
        try_divide(change, previous_count).alias("relative_change"),
        coalesce(F.abs(change) > tolerance * previous_count, lit(False)).alias(
            "drifted"
        ),
    )


def _compute_deciles(baseline_counts: DataFrame) -> DataFrame:
    """Compute the exact deciles of each measurement as columns ``cut_1`` to ``cut_9``."""
    deciles = (
        value_at_rank(ceil(col("size") * k / NUM_BUCKETS)).alias(f"cut_{k}")
        for k in range(1, NUM_BUCKETS)
    )
    return (
        rank_values(baseline_counts, MEASUREMENT_KEYS)
        .groupBy(*MEASUREMENT_KEYS)
        .agg(*deciles)
    )


def _smoothed_shares() -> Column:
    """Build an aggregate of each bucket's share, with additive smoothing of 0.5 to avoid zeros."""
    bucket_counts = (
        when(col("bucket") == b, col("count")).otherwise(0) for b in range(NUM_BUCKETS)
    )
    return array(
        *(
            (F.sum(count) + 0.5) / (F.sum("count") + NUM_BUCKETS / 2)
            for count in bucket_counts
        )
    )


def detect_distribution_drift(
    observations: DataFrame, baseline_end: date, threshold: float = 0.2
) -> DataFrame:
    """Compute the population stability index (PSI) per measurement and month after a baseline period.

    Values are binned into ten buckets by the baseline's deciles, and the PSI compares each month's
    distribution over those buckets with the baseline's.
    """
    values = observations.dropna(
        subset=[*MEASUREMENT_KEYS, "value_numeric", "effective_datetime"]
    )
    is_after_baseline = col("effective_datetime") >= timestamp_literal(baseline_end)
    month = when(is_after_baseline, year_month("effective_datetime")).alias(
        "year_month"
    )
    counts = values.groupBy(
        *MEASUREMENT_KEYS, month, col("value_numeric").alias("value")
    ).count()
    counts = materialise(counts, "value-counts")
    is_baseline = col("year_month").isNull()

    bucket = sum(
        (col(f"cut_{k}") < col("value")).cast("int") for k in range(1, NUM_BUCKETS)
    )
    histograms = (
        join_skewed(
            counts,
            _compute_deciles(counts.where(is_baseline)),
            MEASUREMENT_KEYS,
            "inner",
        )
        .withColumn("bucket", bucket)
        .groupBy(*MEASUREMENT_KEYS, "year_month")
        .agg(F.sum("count").alias("size"), _smoothed_shares().alias("shares"))
    )
    baseline = F.max(when(is_baseline, struct("size", "shares")))
    comparison_df = histograms.withColumn(
        "baseline", baseline.over(Window.partitionBy(*MEASUREMENT_KEYS))
    )
    psi_terms = zip_with(
        "shares", "baseline.shares", lambda curr, base: (curr - base) * log(curr / base)
    )
    monthly_psi = comparison_df.where(~is_baseline).select(
        *MEASUREMENT_KEYS,
        "year_month",
        col("baseline.size").alias("baseline_count"),
        col("size").alias("month_count"),
        aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term).alias("psi"),
    )
    return monthly_psi.withColumn("drifted", col("psi") > threshold)


def _get_first_arrivals(landed: DataFrame, resource: Resource) -> DataFrame:
    per_id = versions(landed, resource).groupBy(resource.key)
    arrivals = per_id.agg(
        latest_value(EVENT_TIME_COLUMNS[resource], INGESTION_ORDER).alias("happened"),
        F.min("_ingest_timestamp").alias("first_landed"),
    )
    return arrivals.where(col("happened").isNotNull()).drop(resource.key)


def summarise_late_arrivals(landed: Mapping[Resource, DataFrame]) -> DataFrame:
    """Summarise the delay from event time to first ingestion, per table and event month."""
    arrivals = {
        resource.table: _get_first_arrivals(df, resource)
        for resource, df in landed.items()
    }
    delay_micros = micros_between("happened", "first_landed")
    month = year_month("happened").alias("year_month")
    per_month = union_with_labels(arrivals).groupBy("table_name", month)
    return per_month.agg(
        F.count("*").alias("record_count"),
        count_if(delay_micros < 0).alias("early_count"),
        count_if(delay_micros > 7 * MICROS_PER_DAY).alias("over_7_days"),
        count_if(delay_micros > 30 * MICROS_PER_DAY).alias("over_30_days"),
        (F.max(delay_micros) / MICROS_PER_DAY).alias("max_delay_days"),
    )

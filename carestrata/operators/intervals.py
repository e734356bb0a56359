"""Point-in-interval lookups without a range join.

A range join compares every point of a key with every interval of that key, which is quadratic for a
hot key. Here both are sorted into one sequence, and a window assigns each point the most recently
started interval. If that one has ended, an earlier, longer one may still be open. These fallbacks
are precomputed from the nested intervals alone with a stack-based sweep line. Window functions
can't maintain a stack, so that small step runs on Arrow batches. Points never leave the JVM.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    last,
    lead,
    lit,
    nullif,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from carestrata.operators.joins import union_all
from carestrata.operators.slices import SLICE, Slices
from carestrata.session import shipped

# Sort order for events with the same timestamp; it makes both interval bounds inclusive.
_START, _POINT, _END = 0, 1, 2
_SORT_COLUMNS = ("_at", "_kind", "_id")


def _find_group_starts(batch: pa.RecordBatch, partition: Sequence[str]) -> np.ndarray:
    is_group_start = np.zeros(batch.num_rows, dtype=bool)
    for name in partition:
        codes = pc.dictionary_encode(
            batch[name], null_encoding="encode"
        ).indices.to_numpy()
        is_group_start[1:] |= codes[1:] != codes[:-1]
    return is_group_start


@shipped
def _sweep_partition(
    partition: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match each point in a sorted partition to the most recently started interval still open."""
    open_intervals = None
    for batch in batches:
        if open_intervals is not None:
            batch = pa.concat_batches([open_intervals, batch])
        ends = batch["_end"].fill_null(0).to_numpy().tolist()
        times = batch["_at"].to_numpy().tolist()
        kinds = batch["_kind"].to_numpy().tolist()
        stack, point_indices, match_indices = [], [], []
        for row_idx, is_group_start in enumerate(
            _find_group_starts(batch, partition).tolist()
        ):
            if is_group_start:
                stack.clear()
            is_point = kinds[row_idx] == _POINT
            # A point pops expired intervals; a new interval pops those that end no later than it does.
            min_end = times[row_idx] if is_point else ends[row_idx] + 1
            while stack and ends[stack[-1]] < min_end:
                stack.pop()
            if is_point:
                point_indices.append(row_idx)
                match_indices.append(stack[-1] if stack else row_idx)
            else:
                stack.append(row_idx)
        open_intervals = batch.take(np.array(stack, dtype=np.int64))
        matches = batch["_interval"].take(np.array(match_indices, dtype=np.int64))
        col_idx = batch.schema.get_field_index("_interval")
        yield batch.take(np.array(point_indices, dtype=np.int64)).set_column(
            col_idx, "_interval", matches
        )


def _find_spanning_intervals(cross_slice_df: DataFrame, slices: Slices) -> DataFrame:
    """For each slice, return the latest-starting interval that begins before it and ends after it."""
    longest_first = Window.partitionBy(*slices.partition).orderBy(desc("_last"))
    # Each start slice yields one candidate per later slice: its latest-starting interval that spans it.
    candidate_cols = {
        "_best": F.max("_best").over(longest_first),
        "_first": coalesce(lead("_last").over(longest_first), col(SLICE) + 1),
    }
    return (
        cross_slice_df.where(col("_last") > col(SLICE) + 1)
        .groupBy(*slices.partition, "_last")
        .agg(F.max(struct(*_SORT_COLUMNS, "_end", "_interval")).alias("_best"))
        .withColumns(candidate_cols)
        .withColumn(SLICE, explode(sequence("_first", col("_last") - 1)))
        .groupBy(*slices.partition)
        .agg(F.max("_best").alias("_best"))
        .select(*slices.partition, "_best.*")
    )


def _assign_slices(
    starts: DataFrame, point_events: DataFrame, key: str
) -> tuple[DataFrame, list[str]]:
    """Assign points and intervals to independent slices; return the events and partition columns.

    An interval is replicated to the slice in which it ends, so ends count towards slice boundaries.
    Of the intervals that span a whole slice only the latest-starting can match, so only it is copied.
    """
    ends = starts.withColumns({"_at": col("_end"), "_kind": lit(_END)})
    slices = Slices(
        union_all([starts, point_events, ends]), [key], _SORT_COLUMNS, ["_id"]
    )
    events = slices.assign(union_all([starts, point_events]))
    if slices.needed:
        slice_ranges = slices.assign(
            slices.assign(starts), "_last", ["_end", lit(_END), "_id"]
        )
        cross_slice_df = slice_ranges.where(col("_last") > col(SLICE))
        end_slice_df = cross_slice_df.withColumn(SLICE, col("_last")).drop("_last")
        events = union_all(
            [events, _find_spanning_intervals(cross_slice_df, slices), end_slice_df]
        )
    return events, slices.partition


def _find_resuming_intervals(starts: DataFrame, partition: Sequence[str]) -> DataFrame:
    """Find the interval that is active just after each nested or enclosing interval ends."""
    asc_window = Window.partitionBy(*partition).orderBy(*_SORT_COLUMNS)
    desc_window = Window.partitionBy(*partition).orderBy(*map(desc, _SORT_COLUMNS))
    end = col("_end")
    is_nested = (F.max(end).over(asc_window) > end) | (
        F.min(end).over(desc_window) < end
    )
    nested = starts.withColumn("_nested", is_nested).where("_nested").drop("_nested")
    is_start = col("_kind") == _START
    events = nested.withColumn("_kind", explode(lit([_START, _POINT]))).withColumns(
        {
            "_at": when(is_start, col("_at")).otherwise(end + 1),
            "_interval": when(is_start, col("_interval")),
        }
    )
    sorted_events = events.repartition(*partition).sortWithinPartitions(
        *partition, *_SORT_COLUMNS
    )
    matches = sorted_events.mapInArrow(
        partial(_sweep_partition, partition), sorted_events.schema
    )
    return matches.withColumns({"_at": end, "_kind": lit(_END)})


def find_containing_interval(
    points: DataFrame, intervals: DataFrame, key: str
) -> DataFrame:
    """Match each point to the latest-starting interval with the same key that contains it.

    ``points`` has the columns ``key``, ``id`` and ``at``; ``intervals`` has ``key``, ``id``,
    ``start``, ``end`` and ``detail``. Bounds are inclusive, and the highest id breaks ties on start.
    The result has the columns of ``points`` and the matched interval's ``detail``, or null.
    """
    is_valid = col(key).isNotNull() & (col("start") <= col("end"))
    starts = intervals.where(is_valid).select(
        key,
        unix_micros("start").alias("_at"),
        lit(_START).alias("_kind"),
        col("id").alias("_id"),
        unix_micros("end").alias("_end"),
        col("detail").alias("_interval"),
    )
    null_sentinel = lit(-(2**63))
    point_events = points.select(
        key,
        coalesce(unix_micros("at"), null_sentinel).alias("_at"),
        lit(_POINT).alias("_kind"),
        col("id").alias("_id"),
    )
    events, partition = _assign_slices(starts, point_events, key)
    resume_events = _find_resuming_intervals(
        events.where(col("_kind") == _START), partition
    )
    asc_window = Window.partitionBy(*partition).orderBy(*_SORT_COLUMNS)
    running_window = asc_window.rowsBetween(Window.unboundedPreceding, 0)

    def get_last_event(kind: int) -> Column:
        event = when(col("_kind") == kind, struct("_end", "_interval"))
        return last(event, ignorenulls=True).over(running_window)

    all_events = union_all([events, resume_events])
    all_events = all_events.withColumns(
        {"_started": get_last_event(_START), "_resumed": get_last_event(_END)}
    )
    open_interval = when(col("_started._end") >= col("_at"), col("_started"))
    return all_events.where(col("_kind") == _POINT).select(
        key,
        col("_id").alias("id"),
        timestamp_micros(nullif("_at", null_sentinel)).alias("at"),
        coalesce(open_interval, "_resumed")["_interval"].alias("detail"),
    )

"""Running aggregates and as-of lookups over the ordered rows of each key.

Regular keys need one shuffle and one window. A hot key is split into slices: each slice runs the
same window, then merges in the aggregates of the preceding slices. Those aggregates come from a
materialised copy of the hot keys' rows, so chained scans still read the full input only once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    desc,
    greatest,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from carestrata.operators.joins import join_null_safe
from carestrata.operators.slices import SLICE, Slices
from carestrata.sources.workspace import materialise


@dataclass(frozen=True)
class RunningAggregate:
    """A value, an aggregate function that ignores nulls, and a function to merge partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum. For a struct that starts with the sort key, this is the latest value."""
    return RunningAggregate(value, F.max, greatest)


def least(value: Column) -> RunningAggregate:
    """Build a running minimum. For a struct that starts with the sort key, this is the earliest value."""
    return RunningAggregate(value, F.min, F.least)


def total(value: Column) -> RunningAggregate:
    """Build a running sum that is 0 if there are no values. True counts as 1."""
    return RunningAggregate(
        value.cast("bigint"), F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and sorted within each key. Null is treated as a regular key."""

    _rows: DataFrame
    _slices: Slices
    _dominant: DataFrame | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        identity: Sequence[str] | None = None,
    ) -> "Timeline":
        """Build a timeline. ``identity`` identifies a row and defaults to the last ``order`` column."""
        slices = Slices(rows, keys, order, identity or order[-1:])
        if not slices.needed:
            return cls(rows, slices, None)
        rows = slices.assign(rows)
        return cls(
            rows,
            slices,
            materialise(rows.where(col(SLICE).isNotNull()), "dominant-keys"),
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(SLICE)

    def where(self, condition: Column) -> "Timeline":
        return self._changed_by(lambda rows: rows.where(condition))

    def before(self, **columns: RunningAggregate) -> "Timeline":
        """Add aggregates over the preceding rows with the same key."""
        return self._scan(columns, asc)

    def after(self, **columns: RunningAggregate) -> "Timeline":
        """Add aggregates over the following rows with the same key."""
        return self._scan(columns, desc)

    def _changed_by(self, transform: Callable[[DataFrame], DataFrame]) -> "Timeline":
        hot_key_rows = transform(self._dominant) if self._slices.needed else None
        return Timeline(transform(self._rows), self._slices, hot_key_rows)

    def _scan(
        self, columns: Mapping[str, RunningAggregate], direction: Callable
    ) -> "Timeline":
        def build_preceding_window(partition: Sequence[str], order: Sequence[str]):
            window = Window.partitionBy(*partition).orderBy(*map(direction, order))
            return window.rowsBetween(Window.unboundedPreceding, -1)

        slices = self._slices
        aggregates = {name: agg.aggregate(agg.value) for name, agg in columns.items()}
        row_window = build_preceding_window(slices.partition, slices.order)
        window_cols = {
            name: aggregate.over(row_window) for name, aggregate in aggregates.items()
        }
        if not slices.needed:
            final_cols = {
                n: agg.combine(col(n), lit(None)) for n, agg in columns.items()
            }
            return self._changed_by(
                lambda rows: rows.withColumns(window_cols).withColumns(final_cols)
            )

        grouped = self._dominant.groupBy(*slices.partition)
        slice_aggs = grouped.agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        slice_window = build_preceding_window(slices.keys, [SLICE])
        carry_cols = [
            agg.aggregate(col(n)).over(slice_window).alias(n)
            for n, agg in columns.items()
        ]
        # Safe to broadcast: one row per slice, and there are at most 2 * MAX_CUTS slices.
        carry_df = broadcast(
            slice_aggs.select(*slices.partition, struct(*carry_cols).alias("_carry"))
        )
        final_cols = {
            n: agg.combine(col(n), col("_carry")[n]) for n, agg in columns.items()
        }

        def add_running_aggregates(rows: DataFrame) -> DataFrame:
            rows = join_null_safe(
                rows.withColumns(window_cols), carry_df, slices.partition, "left"
            )
            return rows.withColumns(final_cols).drop("_carry")

        return self._changed_by(add_running_aggregates)


def _scan_timeline(
    scan: Callable[..., Timeline],
    rows: DataFrame,
    key: str,
    identity: str,
    known_at: Column,
    asked_at: Sequence[Column],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Explode each row into a fact event and one lookup event per ``asked_at`` time, then scan them."""
    is_lookup = col("_place") > 0
    events = (
        rows.select("*", posexplode(array(known_at, *asked_at)).alias("_place", "_at"))
        .where(col("_at").isNotNull())
        .select(
            key,
            "_at",
            "_place",
            xxhash64(identity).alias("_tie"),
            when(
                is_lookup, struct(*(name for name in rows.columns if name != key))
            ).alias("_row"),
            *(when(~is_lookup, agg.value).alias(name) for name, agg in columns.items()),
        )
    )
    timeline = Timeline.of(events, [key], ["_at", "_place", "_tie"])
    aggregated = scan(
        timeline, **{n: replace(agg, value=col(n)) for n, agg in columns.items()}
    )
    lookup_idx = (col("_place") - 1).alias("question")
    return aggregated.rows.where(is_lookup).select(key, "_row.*", lookup_idx, *columns)


def look_back(
    rows: DataFrame,
    key: str,
    identity: str,
    known_at: Column,
    asked_at: Sequence[Column],
    **columns: RunningAggregate,
) -> DataFrame:
    """Perform an as-of self-join without generating row pairs.

    A row contributes to aggregates from ``known_at`` onwards, or never if that is null. It is
    returned once per non-null ``asked_at`` timestamp, with that timestamp's index as ``question``
    and the aggregates over rows with the same key known at or before that timestamp.
    """
    return _scan_timeline(
        Timeline.before, rows, key, identity, known_at, asked_at, columns
    )


def look_ahead(
    rows: DataFrame,
    key: str,
    identity: str,
    known_at: Column,
    asked_at: Sequence[Column],
    **columns: RunningAggregate,
) -> DataFrame:
    """Like ``look_back``, but aggregate the rows known strictly after each ``asked_at`` timestamp."""
    return _scan_timeline(
        Timeline.after, rows, key, identity, known_at, asked_at, columns
    )

"""Range partitioning of a hot key's rows into slices that separate tasks can process.

A window per patient sends all of a patient's rows to one task, and a shared record for unidentified
patients can account for a third of the table. A small sample identifies such keys and their slice
boundaries. Boundaries include tie-breakers, so even rows with the same timestamp are distributed.
Results never depend on the choice of boundaries.
"""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from carestrata.operators.columns import prevent_filter_pushdown
from carestrata.operators.joins import join_null_safe
from carestrata.settings import DEFAULT_SLICE_ROWS, SLICE_ROWS

SLICE = "_slice"

# Maximum number of cut points across all keys. It bounds the data collected or broadcast for
# slicing; larger tables get larger slices instead.
MAX_CUTS = 8_192
_SAMPLES_PER_SLICE = 8


def _sort_key(order: Sequence[Column | str]) -> Column:
    cols = (F.col(col) if isinstance(col, str) else col for col in order)
    return struct(*(col.alias(f"_{i}") for i, col in enumerate(cols)))


def _compute_cut_points(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], identity: Sequence[str]
) -> DataFrame:
    """Return one row per key that exceeds the slice size, with its cut points in ascending order."""
    rows_per_slice = int(
        rows.sparkSession.conf.get(SLICE_ROWS, str(DEFAULT_SLICE_ROWS))
    )
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    # Unlike a random sample, a filter on the hash of the id is pushed down to the scan.
    hash_threshold = 2**64 * samples_per_slice // rows_per_slice - 2**63 - 1
    sample = (
        rows.select(
            *keys, _sort_key(order).alias("_cut"), xxhash64(*identity).alias("_hash")
        )
        .where(F.col("_hash") <= hash_threshold)
        .hint("rebalance")
        .orderBy("_hash")
        .limit(MAX_CUTS * samples_per_slice)
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
    cuts_df = sample.withColumn("_place", row_number).where(
        F.col("_place") % samples_per_slice == 0
    )
    return cuts_df.groupBy(*keys).agg(sort_array(collect_list("_cut")).alias("_cuts"))


class Slices:
    """Slice boundaries (cut points) for a table's hot keys; most tables have none.

    ``identity`` lists the columns that identify a row. ``partition`` lists the columns to shuffle by.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        identity: Sequence[str],
    ):
        self.keys, self.order = list(keys), list(order)
        cuts_df = _compute_cut_points(rows, keys, order, identity)
        cuts_arrow = cuts_df.toArrow()
        self.needed = cuts_arrow.num_rows > 0
        self.partition = [*keys, SLICE] if self.needed else list(keys)
        if self.needed:
            self._cuts = rows.sparkSession.createDataFrame(cuts_arrow, cuts_df.schema)
            self._most_cuts = pc.max(pc.list_value_length(cuts_arrow["_cuts"])).as_py()

    def assign(
        self,
        rows: DataFrame,
        output_col: str = SLICE,
        order: Sequence[Column | str] | None = None,
    ) -> DataFrame:
        """Add each row's slice index using binary search; it is null for keys that aren't sliced."""
        if not self.needed:
            return rows
        sort_key = _sort_key(order or self.order)
        slice_idx = F.col(output_col)
        rows = join_null_safe(rows, broadcast(self._cuts), self.keys, "left")
        rows = rows.withColumn(output_col, when(F.col("_cuts").isNotNull(), 0))
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate_idx = slice_idx + (1 << bit)
            is_at_or_after_cut = try_element_at("_cuts", candidate_idx) <= sort_key
            rows = rows.withColumn(
                output_col, when(is_at_or_after_cut, candidate_idx).otherwise(slice_idx)
            )
        # If pushed down, a filter on the slice index would triple in size with every search step.
        return rows.drop("_cuts").withColumn(
            output_col, prevent_filter_pushdown(slice_idx)
        )

"""Size-balanced sharding using histogram sort (Kale and Krishnan, 1993) in pure Spark SQL.

Each pass computes exact byte and row counts below a set of candidate boundaries (probes), then
adds finer probes wherever a splitter is still too far from its target. The passes scan only a
materialised table of keys and sizes. Documents are shuffled once, after all splitters are known.

Each shard is subdivided into key ranges, one per task. The histogram gives the row offset of each
range, so slots can be numbered without moving a whole shard into one partition.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    floor,
    get,
    lit,
    lpad,
    octet_length,
    row_number,
    split,
    when,
    xxhash64,
)

from carestrata.llm.frames import (
    doc_id,
    get_parallelism,
    text,
    unpack_row_struct,
    row_struct,
)
from carestrata.sources.workspace import materialise

_KEY_DIGITS = 16
_MAX_KEY_SENTINEL = "G"
_PROBES_PER_PASS = 1024
_LEAST_PROBES_PER_BUCKET = 8


class _Bucket(NamedTuple):
    """Key range, byte size and row count of the rows between two adjacent probes."""

    low: str
    high: str
    size: int
    rows: int

    @property
    def is_one_group(self) -> bool:
        return self.low[:_KEY_DIGITS] == self.high[:_KEY_DIGITS]

    def probes(self, count: int) -> set[str]:
        """Return up to ``count`` evenly spaced keys in the interval (low, high]."""
        low, high = int(self.low, 16), int(self.high, 16)
        return {
            f"{high - (high - low) * n // count:0{len(self.low)}X}"
            for n in range(count)
        }


def _sort_key(keys: Sequence[Column]) -> Column:
    """Encode integer keys as one fixed-width, order-preserving hex string, with nulls first."""
    min_long = lit(-(1 << 63))
    unsigned = (
        coalesce(key.cast("bigint"), min_long).bitwiseXOR(min_long) for key in keys
    )
    return concat(*(lpad(F.hex(key), _KEY_DIGITS, "0") for key in unsigned))


def _array_literal(values: Sequence) -> Column:
    return split(lit(",".join(map(str, values))), ",")


def _bisect_right(key: Column, boundaries: Sequence[str]) -> Column:
    """Count the sorted boundaries less than or equal to the key, using binary search."""
    boundary_array = _array_literal([*boundaries, _MAX_KEY_SENTINEL])
    steps = lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])
    return aggregate(
        steps,
        lit(0),
        lambda idx, step: when(
            get(boundary_array, idx + step - 1) <= key, idx + step
        ).otherwise(idx),
    )


def _compute_histogram(sizes: DataFrame, probes: set[str]) -> list[_Bucket]:
    buckets = sizes.groupBy(_bisect_right(col("key"), sorted(probes)).alias("bucket"))
    bucket_stats = buckets.agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"))
    return sorted(_Bucket(*row[1:]) for row in bucket_stats.collect())


def _find_range_boundaries(
    sizes: DataFrame,
    num_shards: int,
    ranges_per_shard: int,
    tolerance: float,
    group_tolerance: float,
) -> tuple[list[str], list[int]]:
    """Return the start key of every range except the first, and the row offset of every range."""
    num_ranges = num_shards * ranges_per_shard
    buckets = _compute_histogram(sizes, set())
    if not buckets:
        return [], [0] * num_ranges
    total_bytes = buckets[0].size

    def allowed_error(splitter: int, bucket: _Bucket) -> float:
        if splitter % ranges_per_shard:
            return total_bytes / num_ranges / 4
        return (
            total_bytes
            / num_shards
            * max(tolerance, group_tolerance * bucket.is_one_group)
        )

    while True:
        byte_offsets = [0, *accumulate(bucket.size for bucket in buckets)]
        edges = [*(bucket.low for bucket in buckets), _MAX_KEY_SENTINEL]
        nearest_edges, probes, buckets_to_refine = [], set(), set()
        for splitter in range(1, num_ranges):
            target = total_bytes * splitter // num_ranges
            idx = bisect_right(byte_offsets, target) - 1
            error, edge = min(
                (abs(byte_offsets[edge] - target), edge) for edge in (idx, idx + 1)
            )
            nearest_edges.append(edge)
            probes.update(edges[idx : idx + 2])
            if (
                error > allowed_error(splitter, buckets[idx])
                and buckets[idx].low < buckets[idx].high
            ):
                buckets_to_refine.add(buckets[idx])
        if not buckets_to_refine:
            row_offsets = [0, *accumulate(bucket.rows for bucket in buckets)]
            return [edges[edge] for edge in nearest_edges], [
                row_offsets[edge] for edge in [0, *nearest_edges]
            ]
        num_probes = max(
            _PROBES_PER_PASS // len(buckets_to_refine), _LEAST_PROBES_PER_BUCKET
        )
        buckets = _compute_histogram(
            sizes,
            probes.union(*(bucket.probes(num_probes) for bucket in buckets_to_refine)),
        )


def shard_documents(
    docs: DataFrame,
    shards: int,
    keys: Sequence[Column] | None = None,
    tolerance: float = 0.001,
    group_tolerance: float = 0.01,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``shard`` and ``slot`` (gapless index within the shard).

    Shards and slots are ordered by the integer ``keys``. The default is a hash of the text followed
    by ``doc_id``, which mixes sources and keeps identical texts adjacent. Each boundary lies within
    ``tolerance`` (a fraction of the shard size in bytes) of its ideal position. It may shift by up
    to ``group_tolerance`` to keep rows with the same first key together; larger groups are split.

    A null or empty text has size 1, and null keys sort first. A very long text, or duplicate rows
    that tie on all keys, cannot be split: the boundary moves to the nearer end, and tied rows get
    consecutive slots. Input columns with the same names as the outputs are overwritten, and all
    others are preserved. Empty input returns an empty DataFrame.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    key = _sort_key(keys or [xxhash64(text()), doc_id()]).alias("key")
    size = (octet_length(text()).cast("bigint") + 1).alias("size")
    ranges_per_shard = ceil(get_parallelism(docs.sparkSession) / shards)
    sizes = materialise(docs.select(key, size), "shard-keys")
    splitters, row_offsets = _find_range_boundaries(
        sizes, shards, ranges_per_shard, tolerance, group_tolerance
    )

    slot_offsets = [
        offset - row_offsets[idx - idx % ranges_per_shard]
        for idx, offset in enumerate(row_offsets)
    ]
    slot_offset = get(_array_literal(slot_offsets), col("range")).cast("bigint")
    index_in_range = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    sharded = (
        docs.select(row_struct(), key, size)
        .withColumn("range", _bisect_right(col("key"), splitters))
        .repartitionById(shards * ranges_per_shard, "range")
        .withColumn("shard", floor(col("range") / ranges_per_shard).cast("int"))
        .withColumn("slot", slot_offset + index_in_range)
    )
    return unpack_row_struct(sharded, "size", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write new Parquet output partitioned by shard. File name order matches slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )

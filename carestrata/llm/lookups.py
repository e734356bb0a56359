"""Join lookup tables (labels, candidates, results) to documents without shuffling unmatched texts.

Small lookup tables are broadcast. For larger ones, a Bloom filter of bounded size is broadcast
instead, and only documents that pass it are shuffled for the join. The join is exact in both cases.
"""

from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    count,
    explode,
    shiftright,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from carestrata.llm.frames import doc_id, text
from carestrata.sources.workspace import materialise, materialise_with_metric

MAX_BROADCAST_KEYS = 1_000_000

# Each page is a 4 KB Spark bitmap, so this caps the Bloom filter at 64 MB.
MAX_FILTER_PAGES = 1 << 14

_POSITION_BITS = 15
_PAGE_BITS = 1 << _POSITION_BITS
_NUM_HASHES = 3

# 12 bits per key gives a false positive rate of about 1%. Below 2, most absent keys would pass.
_BITS_PER_KEY, _LEAST_BITS_PER_KEY = 12, 2


def _is_bit_set(bitmap: str, position: Column) -> Column:
    byte = conv(F.hex(substring(bitmap, shiftright(position, 3) + 1, 1)), 16, 10)
    return bit_get(byte.cast("int"), position % 8).eqNullSafe(1)


class LookupTable:
    """A narrow table of ``rows``, materialised for joining to documents on ``join_keys``."""

    def __init__(self, rows: DataFrame, join_keys: Sequence[str], stage_name: str):
        self.rows, num_rows = materialise_with_metric(rows, stage_name, count("*"))
        self._hash = xxhash64(*join_keys)
        self._filter = None
        self._pages = min(ceil(num_rows * _BITS_PER_KEY / _PAGE_BITS), MAX_FILTER_PAGES)
        if num_rows <= MAX_BROADCAST_KEYS:
            self.rows = broadcast(self.rows)
        elif num_rows * _LEAST_BITS_PER_KEY <= self._pages * _PAGE_BITS:
            bits_df = self.rows.select(
                self._page(), explode(array(self._probes())).alias("bit")
            )
            pages_df = bits_df.groupBy("page").agg(
                bitmap_construct_agg("bit").alias("bitmap")
            )
            self._filter = broadcast(materialise(pages_df, f"{stage_name}-filter"))

    def _page(self) -> Column:
        high_bits = shiftrightunsigned(self._hash, _NUM_HASHES * _POSITION_BITS)
        return (high_bits % self._pages).alias("page")

    def _probes(self) -> list[Column]:
        shifted_hashes = (
            shiftright(self._hash, probe * _POSITION_BITS)
            for probe in range(_NUM_HASHES)
        )
        return [bits.bitwiseAND(_PAGE_BITS - 1).cast("int") for bits in shifted_hashes]

    def sift(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``docs`` into those that may match ``rows`` and those that definitely do not.

        Join keys must have the same types on both sides, and a null key may match a null key.
        """
        if self._filter is None:
            return docs, docs.limit(0)
        joined_df = docs.select("*", self._page()).join(self._filter, "page", "left")
        might_match = reduce(
            and_, (_is_bit_set("bitmap", position) for position in self._probes())
        )
        return joined_df.where(might_match).select(docs.columns), joined_df.where(
            ~might_match
        ).select(docs.columns)


def get_labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (``text``, ``label``) for documents labelled 0 or 1, excluding those with both."""
    valid_labels_df = labels.select(doc_id(), col("label").cast("int")).where(
        "label IN (0, 1)"
    )
    label_lookup = valid_labels_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    label_lookup = LookupTable(
        label_lookup.where("label = top").drop("top"), ["doc_id"], "labels"
    )
    prefiltered_df, _ = label_lookup.sift(docs.select(doc_id(), text()))
    return prefiltered_df.join(label_lookup.rows, "doc_id").drop("doc_id")

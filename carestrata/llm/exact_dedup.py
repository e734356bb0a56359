"""Exact deduplication using Golomb-coded fingerprints (Sanders, Schlag and Müller, 2013).

1. Each partition (sender) sorts short fingerprints of its texts and sends the distinct values to
   the owner of each hash range, at about three bytes per fingerprint.
2. The owner responds to each request with a bitmap of the fingerprints shared with another sender.
3. The bitmaps and each sender's local duplicates identify the candidates. Only candidate texts are
   compared.

To limit skew from heavily duplicated texts, a sender reports each fingerprint once, and the
comparison pre-aggregates duplicates before the shuffle.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from carestrata.llm.frames import (
    doc_id,
    map_batches,
    map_groups,
    get_parallelism,
    text,
    unpack_row_struct,
    row_struct,
)
from carestrata.llm.golomb import decode, encode
from carestrata.llm.lookups import LookupTable
from carestrata.llm.texts import lengths_to_offsets
from carestrata.operators.joins import join_skewed, union_all
from carestrata.sources.workspace import materialise

# Target number of fingerprints sorted per sender, and roughly the number received per owner.
_FINGERPRINTS_PER_PARTITION = 1 << 20

_REQUEST_SCHEMA = (
    "sender long, owner long, code binary, copies array<long>, doc_ids array<long>"
)


def _group_sender_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _FINGERPRINTS_PER_PARTITION:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _build_fingerprint_requests(docs: DataFrame, spare_bits: int) -> DataFrame:
    """Encode fingerprints into one ``code`` per (sender, owner), with their counts and doc ids."""
    num_rows = docs.count()
    num_tasks = get_parallelism(docs.sparkSession)
    num_owners = max(num_tasks, ceil(num_rows / _FINGERPRINTS_PER_PARTITION))
    range_size = min(num_rows << spare_bits, 1 << 62) // num_owners + 1

    def encode_requests(batches):
        for block_id, block in enumerate(_group_sender_batches(batches)):
            block = block.sort_by("fingerprint")
            fingerprints, counts = np.unique(
                block["fingerprint"].to_numpy(), return_counts=True
            )
            owner_ids, starts = np.unique(fingerprints // range_size, return_index=True)
            offsets = np.append(starts, len(fingerprints))
            doc_ids = block["doc_id"].combine_chunks()
            yield {
                "sender": np.full(
                    len(owner_ids), TaskContext.get().partitionId() << 32 | block_id
                ),
                "owner": owner_ids,
                "code": [
                    encode(chunk)
                    for chunk in np.split(fingerprints % range_size, starts[1:])
                ],
                "copies": pa.LargeListArray.from_arrays(offsets, counts),
                "doc_ids": pa.LargeListArray.from_arrays(
                    lengths_to_offsets(counts)[offsets], doc_ids
                ),
            }

    fingerprint = pmod(xxhash64(text()), lit(num_owners * range_size)).alias(
        "fingerprint"
    )
    return map_batches(
        docs.select(doc_id(), fingerprint).coalesce(num_tasks),
        encode_requests,
        _REQUEST_SCHEMA,
    )


def _build_duplicate_bitmaps(inbox: pa.Table) -> dict:
    fingerprints = [decode(code) for code in inbox["code"].to_pylist()]
    _, inverse, sender_counts = np.unique(
        np.concatenate(fingerprints), return_inverse=True, return_counts=True
    )
    shared_masks = np.split(
        sender_counts[inverse] > 1,
        lengths_to_offsets(list(map(len, fingerprints)))[1:-1],
    )
    bitmaps = [np.packbits(mask).tobytes() for mask in shared_masks]
    return {"sender": inbox["sender"], "owner": inbox["owner"], "bitmap": bitmaps}


def _decode_duplicate_bitmaps(batches):
    for batch in batches:
        lengths = batch["copies"].value_lengths().to_pylist()
        bitmaps = (
            np.frombuffer(bitmap, np.uint8) for bitmap in batch["bitmap"].to_pylist()
        )
        shared_masks = [
            np.unpackbits(bitmap, count=length)
            for bitmap, length in zip(bitmaps, lengths)
        ]
        counts = batch["copies"].flatten().to_numpy()
        is_candidate = np.repeat(
            (np.concatenate(shared_masks) > 0) | (counts > 1), counts
        )
        yield {"doc_id": batch["doc_ids"].flatten().filter(is_candidate).drop_null()}


def find_candidate_ids(docs: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Return each duplicate's ``doc_id``, with a false positive rate of about 2**-``spare_bits``."""
    requests_df = materialise(
        _build_fingerprint_requests(docs, spare_bits), "fingerprints"
    )
    payloads_df = requests_df.select("sender", "owner", "code")
    responses_df = map_groups(
        payloads_df,
        ["owner"],
        _build_duplicate_bitmaps,
        "sender long, owner long, bitmap binary",
    )
    joined_df = requests_df.drop("code").join(responses_df, ["sender", "owner"])
    return map_batches(joined_df, _decode_duplicate_bitmaps, "doc_id long").distinct()


def _verify_candidates(candidates_df: DataFrame) -> DataFrame:
    """Group candidates by text bytes. A materialised row id breaks ties between identical rows."""
    indexed_df = candidates_df.select("row", monotonically_increasing_id().alias("n"))
    keyed_df = materialise(indexed_df, "suspects").select(
        "row",
        xxhash64(text("row.text")).alias("hash"),
        text("row.text").cast("binary").alias("bytes"),
        struct(doc_id("row.doc_id"), "n").alias("rank"),
    )
    groups_df = keyed_df.groupBy("hash", "bytes").agg(
        F.max("rank").alias("best"), count("*").alias("group_size")
    )
    return join_skewed(keyed_df, groups_df, ["hash", "bytes"], "inner").select(
        "row",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("rank.n") == col("best.n")).alias("kept"),
    )


def _find_duplicates(docs: DataFrame, spare_bits: int) -> DataFrame:
    candidates = find_candidate_ids(docs, spare_bits).withColumn("suspect", lit(True))
    candidates = LookupTable(candidates, ["doc_id"], "ids")
    prefiltered_df, unmatched_df = candidates.sift(docs.select(row_struct(), doc_id()))
    flagged_df = union_all(
        [prefiltered_df.join(candidates.rows, "doc_id", "left"), unmatched_df]
    )
    is_candidate = col("suspect").isNotNull() | col("doc_id").isNull()
    unique_df = flagged_df.where(~is_candidate).select(
        "row", "doc_id", lit(1).cast("bigint"), lit(True)
    )
    return _verify_candidates(flagged_df.where(is_candidate)).union(unique_df)


def mark_exact_duplicates(docs: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, marking the largest id per text as kept.

    Texts are compared byte for byte at any length, and null is treated as empty. Raising
    ``spare_bits`` gives longer fingerprints and fewer candidates, but never changes the result.
    Exactly one row per group is kept, even if that row is duplicated. Null ids rank lowest. Result
    columns replace input columns of the same name; other columns are preserved. Empty input
    returns an empty DataFrame.
    """
    return unpack_row_struct(
        _find_duplicates(docs, spare_bits), "keep_id", "group_size", "kept"
    )


def drop_exact_duplicates(docs: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Return the rows kept by ``mark_exact_duplicates``, preserving the input columns."""
    return unpack_row_struct(_find_duplicates(docs, spare_bits).where("kept"))

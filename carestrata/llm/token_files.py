"""Store a corpus as a single token id stream in patched frame-of-reference (PFOR) blocks.

The output directory contains two tables. ``segments`` splits the stream at document boundaries and
stores the encoded ``blocks`` (see ``pfor``), the ``block_starts`` index, and each document's id and
length. ``parts`` records the stream offset of each segment file; it is written last, so it also
serves as a completion marker. Parquet is only the container format: it lets Spark commit the files
safely to any storage system and skip segments that a reader doesn't request.
"""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, greatest, least, lit, xxhash64

from carestrata.llm.frames import doc_id, map_batches, cache_per_worker, text
from carestrata.llm.pfor import BLOCK_SIZE, decode, encode
from carestrata.llm.texts import lengths_to_offsets, slice_by_weight, sliced
from carestrata.llm.tokens import Encoder, pack_token_ids, read_tokenizer_definition
from carestrata.session import create_small_dataframe

_SEGMENT_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "block_starts array<int>, blocks binary"
)
_PART_SCHEMA = "part int, part_start long, part_tokens long"

# Blocks are already compressed. Small row groups keep writer and reader memory usage low.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "4",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = 90,
    segment_tokens: int = 1 << 17,
) -> None:
    """Tokenise all documents and write the token ids to a new directory, sorted by ``doc_id``.

    ``end_id`` is appended to each document and is the only token of a null or empty text. Documents
    are never split, so a very long text produces an oversized segment. Every row is written: null
    ids sort first, and duplicate ids are ordered by text hash. Other columns are ignored, and empty
    input produces an empty stream.
    """
    if not 0 <= percentile <= 100:
        raise ValueError("percentile must lie between 0 and 100")
    spark = docs.sparkSession
    get_encoder = cache_per_worker(
        spark, Encoder, read_tokenizer_definition(tokenizer_file), end_id
    )

    def encode_segments(batches):
        offset = 0
        for batch in sliced(batches):
            token_ids, doc_offsets = get_encoder().encode(batch["text"])
            doc_lengths = np.diff(doc_offsets)
            for row_slice in slice_by_weight(doc_lengths, segment_tokens):
                values = token_ids[
                    doc_offsets[row_slice.start] : doc_offsets[row_slice.stop]
                ]
                blocks, block_starts = encode(values, percentile)
                yield {
                    "part": [TaskContext.get().partitionId()],
                    "offset": [offset],
                    "n_tokens": [len(values)],
                    "doc_ids": [batch["doc_id"][row_slice].to_pylist()],
                    "doc_tokens": [doc_lengths[row_slice]],
                    "block_starts": [block_starts.astype(np.int32)],
                    "blocks": [blocks],
                }
                offset += len(values)

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        docs.select(doc_id(), text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    map_batches(sorted_docs, encode_segments, _SEGMENT_SCHEMA).write.options(
        **_PARQUET_WRITE_OPTIONS
    ).parquet(f"{path}/segments")

    segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")
    part_sizes = dict(sorted(segments.groupBy("part").sum("n_tokens").collect()))
    parts = zip(
        part_sizes,
        lengths_to_offsets(list(part_sizes.values())).tolist(),
        part_sizes.values(),
    )
    create_small_dataframe(spark, parts, _PART_SCHEMA).coalesce(1).write.parquet(
        f"{path}/parts"
    )


def _read_segments(spark: SparkSession, path: str, parts: DataFrame) -> DataFrame:
    """Read the segments of ``parts`` (one part per write task) and add their ``start`` offset."""
    segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")
    joined = segments.join(broadcast(parts), "part")
    return joined.withColumn("start", col("part_start") + col("offset"))


def _decode_token_range(
    batch: pa.RecordBatch, row: int, start: int, stop: int
) -> np.ndarray:
    """Return a range of one segment's token ids, decoding only the blocks that overlap it."""
    block_starts = batch["block_starts"][row].values.to_numpy()[
        start // BLOCK_SIZE : -(-stop // BLOCK_SIZE)
    ]
    return decode(batch["blocks"][row].as_buffer(), block_starts)[start % BLOCK_SIZE :][
        : stop - start
    ]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

    The token ids are packed as little-endian unsigned 32-bit integers.
    """

    def decode_documents(batches):
        for batch in batches:
            for row, segment_start in enumerate(batch["start"].to_pylist()):
                doc_offsets = lengths_to_offsets(
                    batch["doc_tokens"][row].values.to_numpy()
                )
                yield {
                    "doc_id": batch["doc_ids"][row].values,
                    "start": segment_start + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": pack_token_ids(
                        _decode_token_range(batch, row, 0, doc_offsets[-1]), doc_offsets
                    ),
                }

    segments = _read_segments(
        spark, path, spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts")
    )
    return map_batches(
        segments, decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the stream range ``[start, stop)`` as one (``start``, ``ids``) row per segment."""

    def overlaps_range(start_col: str, length_col: str):
        end = col(start_col) + col(length_col)
        return greatest(start_col, lit(start)) < least(end, lit(stop))

    def decode_range(batches):
        for batch in batches:
            for row, segment_start in enumerate(batch["start"].to_pylist()):
                offset = max(start - segment_start, 0)
                token_ids = _decode_token_range(
                    batch,
                    row,
                    offset,
                    min(stop - segment_start, batch["n_tokens"][row].as_py()),
                )
                yield {"start": [segment_start + offset], "ids": [token_ids.tobytes()]}

    parts = spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts")
    part_ids = [
        row.part
        for row in parts.where(overlaps_range("part_start", "part_tokens")).collect()
    ]
    segments = _read_segments(spark, path, parts).where(col("part").isin(part_ids))
    segments = segments.where(overlaps_range("start", "n_tokens"))
    return map_batches(segments, decode_range, "start long, ids binary")

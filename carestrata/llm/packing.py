"""Pack documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence length. The pieces are hashed into groups of
bounded size, Spark sorts each group by descending length, and each task streams through its pieces
while keeping only the current group's tournament tree in memory.
"""

from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    floor,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from carestrata.llm.frames import doc_id, map_batches, cache_per_worker, text
from carestrata.llm.texts import (
    lengths_to_offsets,
    texts_to_buffer,
    offsets_to_segment_ids,
    sliced,
)
from carestrata.llm.tokens import Encoder, pack_token_ids, read_tokenizer_definition

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_TYPICAL_BYTES_PER_TOKEN = 4


class TournamentTree:
    """Tracks free space in a growable array of bins; each inner node stores its subtree's maximum."""

    def __init__(self, capacity: int):
        self._capacity, self._bins = capacity, 1
        self._room = [0, capacity]

    def _double(self) -> None:
        leaves = self._room[self._bins :] + [self._capacity] * self._bins
        self._bins *= 2
        self._room = free_space = [0] * self._bins + leaves
        for node in range(self._bins - 1, 0, -1):
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it and return (bin index, offset in the bin)."""
        if self._room[1] < size:
            self._double()
        free_space, node = self._room, 1
        while node < self._bins:
            node = 2 * node + (free_space[2 * node] < size)
        placement = node - self._bins, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement


def _pieces(
    docs: DataFrame, get_encoder, sequence_length: int, id_dtype: str
) -> DataFrame:
    def tokenize_and_split(batches):
        for batch in sliced(batches):
            ids, doc_offsets = get_encoder().encode(batch["text"])
            doc_tokens = np.diff(doc_offsets)
            first_pieces = lengths_to_offsets(-(-doc_tokens // sequence_length))
            rows = offsets_to_segment_ids(first_pieces)
            starts = (np.arange(len(rows)) - first_pieces[rows]) * sequence_length
            split_offsets = np.append(doc_offsets[rows] + starts, len(ids))
            yield {
                "doc_id": batch["doc_id"].take(rows),
                "start": starts,
                "length": np.diff(split_offsets),
                "doc_tokens": doc_tokens[rows],
                "ids": pack_token_ids(ids, split_offsets, id_dtype),
            }

    return map_batches(docs, tokenize_and_split, _PIECE_SCHEMA)


def _first_fit(
    sorted_pieces: DataFrame, sequence_length: int, id_dtype: str
) -> DataFrame:
    def assign_sequences(batches):
        current_group = tree = None
        for batch in batches:
            groups, placements = batch["group"].to_numpy(), []
            for group, length in zip(
                groups.tolist(), batch["length"].to_numpy().tolist()
            ):
                if group != current_group:
                    current_group = group
                    tree = TournamentTree(sequence_length)
                placements.append(tree.place(length))
            bins, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            ids = texts_to_buffer(batch["ids"])[0].view(id_dtype)
            yield dict(zip(batch.column_names, batch.columns)) | {
                "ids": pack_token_ids(
                    ids, lengths_to_offsets(batch["length"].to_numpy())
                ),
                "sequence_id": groups << 32 | bins,
                "offset": offsets,
            }

    return map_batches(
        sorted_pieces,
        assign_sequences,
        f"{_PIECE_SCHEMA}, sequence_id long, offset long",
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 1024,
    end_id: int = 0,
    pieces_per_group: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Tokenise all documents and pack them into sequences of at most ``sequence_length`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``ids`` (little-endian uint32), its ``sequence_id`` and its ``offset`` in
    that sequence. Sequence ids are unique but not consecutive. Groups have about
    ``pieces_per_group`` pieces at any corpus size, and the result depends on ``seed`` but not on
    input partitioning.

    A null or empty text yields one piece containing ``end_id``. A very long text spans multiple
    sequences and groups. Rows with null or duplicate ids are packed too. Ties on length are broken
    by id, start and content. Other columns are ignored, and empty input produces empty output.
    """
    if sequence_length < 1 or pieces_per_group < 1:
        raise ValueError("sequence_length and group_pieces must be positive")
    definition = read_tokenizer_definition(tokenizer_file)
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    shuffle_id_dtype = "<u2" if max_token_id < 1 << 16 else "<u4"
    get_encoder = cache_per_worker(docs.sparkSession, Encoder, definition, end_id)

    docs = docs.select(doc_id(), text())
    estimated_pieces = 1 + octet_length("text") / (
        _TYPICAL_BYTES_PER_TOKEN * sequence_length
    )
    n_groups = ceil(
        (docs.agg(F.sum(floor(estimated_pieces))).first()[0] or 1) / pieces_per_group
    )
    group = pmod(xxhash64(lit(seed), "doc_id", "start", "ids"), lit(n_groups))
    sorted_pieces = (
        _pieces(docs, get_encoder, sequence_length, shuffle_id_dtype)
        .withColumn("group", group)
        .repartition("group")
        .sortWithinPartitions(
            "group", desc("length"), "doc_id", "start", "doc_tokens", "ids"
        )
    )
    return _first_fit(sorted_pieces, sequence_length, shuffle_id_dtype)


def build_padded_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into (``sequence_id``, ``n_tokens``, ``piece_offsets``, ``ids``).

    A sequence is padded to ``sequence_length`` unless its own length is a power of two. The
    offsets mark document boundaries so that a trainer can mask cross-document attention.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        rpad(
            concatenated_ids,
            (4 * padded_length).cast("int"),
            lit(pad_id.to_bytes(4, "little")),
        ).alias("ids"),
    )

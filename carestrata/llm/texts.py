"""Array helpers for processing text within a task: size-bounded slicing, tokenisation and caching."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

# Byte translation table that maps A-Z to a-z.
LOWERCASE_TABLE = bytes(range(256)).lower()


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last item, is below ``limit``."""
    if len(weights):
        split_points = (
            np.flatnonzero(np.diff(lengths_to_offsets(weights)[:-1] // limit)) + 1
        )
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *split_points.tolist(), len(weights)])
        )


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, so memory use scales with the longest text, not the batch."""
    return slice_by_weight(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def sliced(batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES):
    """Split record batches so that each holds about ``max_bytes`` in its ``text`` column."""
    for batch in batches:
        yield from (batch[rows] for rows in slice_texts(batch["text"], max_bytes))


def texts_to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffer_to_texts(
    data, offsets: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets; the zero-copy inverse of ``texts_to_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def build_list_array(
    values: pa.Array, segment_ids: np.ndarray, num_lists: int
) -> pa.Array:
    """Group values into ``num_lists`` lists. The values must already be ordered by segment id."""
    offsets = lengths_to_offsets(np.bincount(segment_ids, minlength=num_lists))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def build_struct_array(**fields) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def translate_bytes(texts: pa.Array, table: bytes) -> pa.Array:
    """Apply a byte translation table to each text. The table must change only ASCII bytes."""
    data, offsets = texts_to_buffer(texts)
    return buffer_to_texts(data.tobytes().translate(table), offsets)


class Words(NamedTuple):
    """Tokenised texts, with words dictionary-encoded as indices into a shared vocabulary."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, table: bytes = LOWERCASE_TABLE) -> "Words":
        """Apply a byte translation table to the texts and tokenise them on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(translate_bytes(texts, table)))

    @classmethod
    def from_lists(cls, token_lists: pa.Array) -> "Words":
        """Dictionary-encode the non-empty tokens of each list."""
        tokens = token_lists.flatten()
        is_non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_non_empty).dictionary_encode()
        offsets = lengths_to_offsets(is_non_empty)[token_lists.offsets.to_numpy()]
        return cls(encoded.indices.to_numpy(), offsets, encoded.dictionary)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)


def count_distinct_pairs(
    segment_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (segment id, 32-bit value) pairs in ascending order, with their counts."""
    pairs, counts = np.unique(
        segment_ids.astype(np.int64) << 32 | values, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def lookup_indices(keys: pa.Array, table: pa.Array) -> np.ndarray:
    """Return the index of each key in ``table``, or -1 if it is missing.

    Neither array may contain duplicates. The hash table is built from ``keys`` only.
    """
    key_indices = (
        pc.index_in(table, value_set=keys.cast(table.type)).fill_null(-1).to_numpy()
    )
    positions = np.full(len(keys), -1)
    positions[key_indices[key_indices >= 0]] = np.flatnonzero(key_indices >= 0)
    return positions


class WordCache:
    """Memoise a function over distinct words, caching up to its first ``capacity`` results.

    Frequent words tend to appear early, so they get cached. Other words are recomputed each call.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 1 << 19
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.large_string())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        cache_indices = lookup_indices(words, self._words)
        is_miss = cache_indices < 0
        uncached_words = words.filter(is_miss)
        cached = self._results.take(cache_indices[~is_miss])
        computed = self._compute(uncached_words)
        if len(self._words) + len(uncached_words) <= self._capacity:
            self._words = pa.concat_arrays([self._words, uncached_words])
            self._results = pa.concat_arrays([self._results, computed])
        result_indices = (
            np.where(is_miss, len(cached) + np.cumsum(is_miss), np.cumsum(~is_miss)) - 1
        )
        return pa.concat_arrays([cached, computed]).take(result_indices)

"""Vectorised similarity join kernels: shingling, MinHash, Bayesian pruning and exact Jaccard."""

import numpy as np
import pyarrow as pa
import xxhash

from carestrata.llm.texts import (
    Words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    slice_by_weight,
    count_distinct_pairs,
)

SIGNATURE_TYPE = np.dtype("<u2")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 15
_SHINGLES_PER_BITSET = 1 << 12


def _pad_word_ids(
    words: Words, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pad short texts with -1 and return word ids, shingle starts and per-text shingle offsets."""
    padded_lengths = np.maximum(words.lengths, shingle_size)
    ids = np.insert(
        words.ids, np.repeat(words.bounds[1:], padded_lengths - words.lengths), -1
    )
    shingle_counts = padded_lengths - shingle_size + 1
    return (
        ids,
        ranges(lengths_to_offsets(padded_lengths)[:-1], shingle_counts),
        lengths_to_offsets(shingle_counts),
    )


def signatures(
    texts: pa.Array, shingle_size: int, n_hashes: int, seed: int
) -> np.ndarray:
    """Compute a MinHash signature of ``n_hashes`` 16-bit values for each text.

    Collisions from truncating to 16 bits are rare and can only increase the estimated similarity.
    """
    words = Words.of(texts)
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    ids, starts, offsets = _pad_word_ids(words, shingle_size)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, [*vocab_bytes, b""]), np.uint64
    )[ids]
    rolling = np.zeros(len(ids) - shingle_size + 1, np.uint64)
    for i in range(shingle_size):
        rolling = (
            rolling ^ rolling >> 32 ^ word_hashes[i : i + len(rolling)]
        ) * _HASH_MULTIPLIER
    shingle_hashes = (rolling[starts] >> 32).astype(np.uint32) | 1

    multipliers = (
        np.random.default_rng(seed).integers(1 << 32, size=n_hashes, dtype=np.uint32)
        | 1
    )
    min_hashes = np.empty((n_hashes, len(texts)), np.uint32)
    for rows in slice_by_weight(np.diff(offsets), _SHINGLE_BATCH_SIZE):
        batch = shingle_hashes[offsets[rows.start] : offsets[rows.stop]]
        batch_offsets = offsets[rows] - offsets[rows.start]
        permuted = np.empty_like(batch)
        for hash_row, multiplier in zip(min_hashes, multipliers):
            hash_row[rows] = np.minimum.reduceat(
                np.multiply(batch, multiplier, out=permuted), batch_offsets
            )
    return np.ascontiguousarray(min_hashes.T >> 1).astype(SIGNATURE_TYPE)


def posterior_above_threshold(threshold: float, n_compared: int) -> np.ndarray:
    """Return P(similarity >= threshold | m hashes match) for m from 0 to ``n_compared``.

    Under a uniform prior the posterior is Beta(m + 1, n_compared - m + 1). Its upper tail equals
    the binomial CDF at m for n_compared + 1 trials with success probability ``threshold``.
    """
    binomial_pmf = np.ones(1)
    for _ in range(n_compared + 1):
        binomial_pmf = np.convolve(binomial_pmf, [1 - threshold, threshold])
    return np.cumsum(binomial_pmf)[:-1]


def build_pruning_schedule(
    threshold: float, tolerance: float, n_hashes: int, step_size: int = 32
) -> list[tuple[slice, int]]:
    """Return each step's signature slice and the cumulative matches required to keep a pair."""
    schedule = []
    for start in range(0, n_hashes, step_size):
        n_compared = min(start + step_size, n_hashes)
        min_matches = int(
            np.searchsorted(posterior_above_threshold(threshold, n_compared), tolerance)
        )
        schedule.append((slice(start, n_compared), min(min_matches, n_compared)))
    return schedule


def band_collision_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a boolean matrix marking the row pairs that collide in at least one LSH band."""
    collisions = np.empty((len(left), len(right)), bool)
    for rows in slice_by_weight(np.full(len(left), len(right)), _PAIR_BATCH_SIZE):
        collisions[rows] = (left[rows, None, :] == right).any(axis=2)
    return collisions


def prune_candidate_pairs(
    min_hashes: np.ndarray, pairs: np.ndarray, schedule: list[tuple[slice, int]]
) -> np.ndarray:
    """Return the candidate pairs (a 2 x n index array) that may still reach the threshold."""
    retained = [pairs[:, :0]]
    for start in range(0, pairs.shape[1], _PAIR_BATCH_SIZE):
        batch = pairs[:, start : start + _PAIR_BATCH_SIZE]
        matches = 0
        for columns, min_matches in schedule:
            matches = matches + (
                min_hashes[batch[0], columns] == min_hashes[batch[1], columns]
            ).sum(axis=1)
            batch = batch[:, matches >= min_matches]
            matches = matches[matches >= min_matches]
        retained.append(batch)
    return np.concatenate(retained, axis=1)


def _build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle id, text index) pairs in ascending order."""
    ids, starts, offsets = _pad_word_ids(Words.of(texts), shingle_size)
    shingle_bytes = pa.py_buffer(
        np.lib.stride_tricks.sliding_window_view(ids, shingle_size)[starts]
    )
    shingle_bytes = pa.Array.from_buffers(
        pa.binary(ids.itemsize * shingle_size), len(starts), [None, shingle_bytes]
    )
    return count_distinct_pairs(
        shingle_bytes.dictionary_encode().indices.to_numpy(),
        offsets_to_segment_ids(offsets),
    )[:2]


def similarity_lower_bounds(
    texts: pa.Array, is_exemplar: np.ndarray, shingle_size: int
) -> np.ndarray:
    """Return per-text bounds such that a pair's similarity is at least the smaller of its two.

    The centroid is the set of c shingles found in a majority of exemplars. If two texts lack m1 and
    m2 of them and have e1 and e2 others, their similarity is at least (c - m1 - m2) / (c + e1 + e2).
    That lies between their values of (c - 2m) / (c + 2e), which are the returned bounds.
    """
    shingles, rows = _build_shingle_sets(texts, shingle_size)
    in_centroid = 2 * np.bincount(shingles, is_exemplar[rows]) > is_exemplar.sum()
    centroid_size = in_centroid.sum()
    n_shared = np.bincount(rows, in_centroid[shingles])
    n_missing = centroid_size - n_shared
    n_extra = np.bincount(rows) - n_shared
    return (centroid_size - 2 * n_missing) / (centroid_size + 2 * n_extra)


def exact_jaccard_similarities(
    texts: pa.Array, pairs: np.ndarray, shingle_size: int
) -> np.ndarray:
    """Compute each pair's exact Jaccard similarity from word shingles rather than their hashes."""
    shingles, rows = _build_shingle_sets(texts, shingle_size)
    set_sizes = np.bincount(rows)

    # Only shingles that occur in two or more texts need a bit in the bitsets.
    is_shared = np.bincount(shingles) > 1
    rows = rows[is_shared[shingles]]
    bits = lengths_to_offsets(is_shared)[shingles[is_shared[shingles]]]
    intersection_sizes = np.zeros(pairs.shape[1], np.int64)
    for first_bit in range(0, is_shared.sum(), _SHINGLES_PER_BITSET):
        chunk = slice(
            *np.searchsorted(bits, [first_bit, first_bit + _SHINGLES_PER_BITSET])
        )
        columns = bits[chunk] - first_bit
        membership = np.zeros((len(texts), columns[-1] // 64 * 64 + 64), bool)
        membership[rows[chunk], columns] = True
        bitsets = np.packbits(membership, axis=1).view(np.uint64)
        for start in range(0, len(intersection_sizes), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            intersection = bitsets[pairs[0, batch]] & bitsets[pairs[1, batch]]
            intersection_sizes[batch] += np.bitwise_count(intersection).sum(
                axis=1, dtype=np.int64
            )
    return intersection_sizes / (
        set_sizes[pairs[0]] + set_sizes[pairs[1]] - intersection_sizes
    )


def find_component_roots(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots

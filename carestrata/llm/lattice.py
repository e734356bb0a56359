"""Marginalise over all subword segmentations of words under a unigram model (Kudo, 2018)."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from carestrata.llm.texts import texts_to_buffer, slice_texts

_WORD_BOUNDARY = b" "
_LATTICE_BYTES = 1 << 17

# Log probabilities in a vocabulary file are never this low, so lower scores must be negated ranks.
_MIN_LOG_PROBABILITY = -100
_ZIPF_OFFSET = 10


class Vocabulary(NamedTuple):
    """Subword pieces as UTF-8 bytes and their probabilities. A leading space marks a word start."""

    pieces: list[bytes]
    probabilities: np.ndarray

    @classmethod
    def of(cls, weighted_pieces: Sequence[tuple[bytes, float]]) -> "Vocabulary":
        """Build a vocabulary from pieces that can occur in a lowercase word, with byte fallback."""
        weights = defaultdict(float)
        for piece, weight in weighted_pieces:
            if piece == piece.lower() and _WORD_BOUNDARY not in piece[1:]:
                weights[piece] += weight
        min_weight = min(weights.values(), default=1.0)
        for byte in range(256):
            weights.setdefault(bytes([byte]), min_weight)
        weight_array = np.array(list(weights.values()))
        return cls(list(weights), weight_array / weight_array.sum())

    @classmethod
    def read(cls, model_file: str) -> "Vocabulary":
        """Load a vocabulary from the pieces and scores of a SentencePiece model.

        Unigram scores are log probabilities. BPE scores only rank pieces by frequency, so they are
        converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_file)
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_token_checks)
        ]
        pieces = [model.id_to_piece(i).replace("▁", " ").encode() for i in piece_ids]
        scores = np.array([model.get_score(i) for i in piece_ids])
        if np.median(scores) >= _MIN_LOG_PROBABILITY:
            weights = np.exp(np.maximum(scores, _MIN_LOG_PROBABILITY))
        else:
            weights = 1 / (
                np.argsort(np.argsort(-scores, kind="stable")) + _ZIPF_OFFSET
            )
        return cls.of(list(zip(pieces, weights)))


class PieceTrie:
    """Trie that matches all pieces at every position of a byte array, one length at a time."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = {piece[:length] for piece in pieces for length in range(len(piece))}
        nodes = [
            None,
            *sorted(prefixes),
            *(piece for piece in pieces if piece not in prefixes),
        ]
        node_ids = {node: node_id for node_id, node in enumerate(nodes)}
        self._children = np.zeros(
            (1 + len(prefixes), 256), np.min_scalar_type(len(nodes))
        )
        for node in nodes[2:]:
            self._children[node_ids[node[:-1]], node[-1]] = node_ids[node]
        self._piece_at = np.full(len(nodes), -1, np.int32)
        self._piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))

    def endings(self, data: np.ndarray) -> np.ndarray:
        """Return a matrix where [i, k] is the id of the (k + 1)-byte piece ending at i, or -1."""
        columns = []
        ends = np.arange(len(data))
        nodes = np.ones(len(data), np.intp)
        while len(ends):
            nodes = self._children[nodes, data[ends]]
            columns.append(np.full(len(data), -1, np.int32))
            columns[-1][ends] = self._piece_at[nodes]
            can_extend = (
                (nodes > 0) & (nodes < len(self._children)) & (ends + 1 < len(data))
            )
            ends = ends[can_extend] + 1
            nodes = nodes[can_extend]
        return np.stack(columns, axis=1)


class _Lattice:
    """Segmentation lattice for a batch of words, scored by the forward algorithm in log space.

    Where no piece spans two adjacent bytes, every segmentation splits and the sum factorises. The
    independent spans between these splits are processed in lockstep, one byte per step.
    """

    def __init__(self, trie: PieceTrie, log_probabilities: np.ndarray, words: pa.Array):
        data, offsets = texts_to_buffer(words)
        data = np.insert(data, offsets[:-1], _WORD_BOUNDARY[0])
        self._endings = trie.endings(data)
        self._scores = np.append(log_probabilities, -np.inf)
        max_lengths = self._endings.shape[1] - np.argmax(
            self._endings[:, ::-1] >= 0, axis=1
        )
        min_starts = np.minimum.accumulate(
            (np.arange(len(data)) + 1 - max_lengths)[::-1]
        )[::-1]
        starts = np.flatnonzero(min_starts == np.arange(len(data)))
        lengths = np.diff(starts, append=len(data))
        span_order = np.argsort(-lengths, kind="stable")
        self._starts = starts[span_order]
        self._lengths = lengths[span_order]
        self._word_of = np.cumsum(data == _WORD_BOUNDARY[0])[self._starts] - 1
        self._active = len(starts) - np.cumsum(np.bincount(lengths))

        # Each span has one slot per prefix, including the empty prefix.
        self._slots = self._starts + span_order
        self._forward = np.zeros(len(data) + len(starts))
        for step in range(1, len(self._active)):
            slots, _, _, path_scores = self._arrivals(step)
            max_scores = path_scores.max(axis=0)
            self._forward[slots] = max_scores + np.log(
                np.exp(path_scores - max_scores).sum(axis=0)
            )

    def _arrivals(self, step: int) -> tuple[np.ndarray, ...]:
        """Return the slots reached after ``step`` bytes and their incoming edges.

        Edges are given as source slots, piece ids and path log weights, indexed by piece length.
        """
        num_active = self._active[step - 1]
        max_length = min(step, self._endings.shape[1])
        slots = self._slots[:num_active] + step
        source_slots = slots - np.arange(1, max_length + 1)[:, None]
        piece_ids = np.ascontiguousarray(
            self._endings[self._starts[:num_active] + step - 1, :max_length].T
        )
        return (
            slots,
            source_slots,
            piece_ids,
            self._forward[source_slots] + self._scores[piece_ids],
        )

    def log_marginals(self) -> np.ndarray:
        return np.bincount(self._word_of, self._forward[self._slots + self._lengths])

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts by propagating word counts backward by path weight."""
        piece_counts = np.zeros(len(self._scores))
        slot_counts = np.zeros(len(self._forward))
        slot_counts[self._slots + self._lengths] = word_counts[self._word_of]
        for step in range(len(self._active) - 1, 0, -1):
            slots, source_slots, piece_ids, path_scores = self._arrivals(step)
            edge_counts = (
                np.exp(path_scores - self._forward[slots]) * slot_counts[slots]
            )
            slot_counts[source_slots] += edge_counts
            np.add.at(piece_counts, piece_ids.ravel(), edge_counts.ravel())
        return piece_counts[:-1]


class UnigramModel:
    """Unigram subword model with natural log probabilities. Words must not contain whitespace."""

    def __init__(self, pieces: Sequence[bytes], log_probabilities: np.ndarray):
        self._trie = PieceTrie(pieces)
        self._log_probabilities = log_probabilities

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, _Lattice]]:
        for row_slice in slice_texts(words, _LATTICE_BYTES):
            yield row_slice, _Lattice(
                self._trie, self._log_probabilities, words[row_slice]
            )

    def log_marginals(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        return np.concatenate(
            [[], *(lattice.log_marginals() for _, lattice in self._lattices(words))]
        )

    def expected_counts(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece in ``words``, weighted by ``word_counts``."""
        partial_counts = (
            lattice.expected_counts(word_counts[row_slice])
            for row_slice, lattice in self._lattices(words)
        )
        return sum(partial_counts, np.zeros(len(self._log_probabilities)))

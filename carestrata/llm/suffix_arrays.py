"""A word-level suffix array over one shard of documents, with vectorised batch search."""

import numpy as np

from carestrata.llm.texts import Words, ranges, slice_by_weight

# Query sentinel for a word missing from the shard's vocabulary, and for the end of a query text.
NO_WORD = -1

_OCCURRENCE_BATCH_SIZE = 1 << 20


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. The last symbol must be unique.

    Uses prefix doubling (Larsson and Sadakane, 2007): each pass sorts only the suffixes that
    are still tied, by the rank of the suffix that follows their already sorted prefix.
    """
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    ranks, prefix_length = symbols.astype(np.int64), 1
    while len(tied):
        starts = order[tied]
        keys = ranks[starts] << 32 | ranks.take(starts + prefix_length, mode="clip")
        sort_indices = np.argsort(keys)
        order[tied] = starts = starts[sort_indices]
        is_group_start = np.diff(keys[sort_indices], prepend=-1) != 0
        ranks[starts] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= 2
    return order


class SuffixArray:
    """A suffix array with a unique terminator per document, so matches never span documents.

    A query is an array of the shard's word ids in which every text ends with ``NO_WORD``.
    """

    def __init__(self, words: Words):
        doc_indices = np.arange(len(words.lengths))
        self.symbols = np.insert(
            words.ids, words.bounds[1:], len(words.vocabulary) + doc_indices
        )
        self.order = sort_suffixes(self.symbols)
        self._first_words = words.bounds[:-1] + doc_indices

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's document index and its word offset within that document."""
        doc_indices = np.searchsorted(self._first_words, positions, "right") - 1
        return doc_indices, positions - self._first_words[doc_indices]

    def _common(self, query, starts, positions, limits) -> np.ndarray:
        """Return longest common prefix (LCP) lengths of query and shard suffixes, up to ``limits``."""
        lengths = np.zeros(len(starts), np.int64)
        active = np.flatnonzero(limits > 0)
        while len(active):
            offsets = lengths[active]
            active = active[
                query[starts[active] + offsets]
                == self.symbols[positions[active] + offsets]
            ]
            lengths[active] += 1
            active = active[lengths[active] < limits[active]]
        return lengths

    def _search(self, query, starts, lengths, after_equals: bool) -> np.ndarray:
        """Binary search the sorted suffixes for the insertion point of each query span."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            query_starts = starts[active]
            positions = self.order[middle]
            limits = lengths[active]
            lcp = self._common(query, query_starts, positions, limits)
            is_after = query[query_starts + lcp] > self.symbols[positions + lcp]
            is_after[lcp == limits] = after_equals
            low[active[is_after]] = middle[is_after] + 1
            high[active[~is_after]] = middle[~is_after]
        return low

    def longest_matches(self, query, starts, lengths) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and one shard position of each query suffix's longest prefix match."""
        ranks = self._search(query, starts, lengths, after_equals=False)
        predecessors, successors = (
            self.order.take(ranks + offset, mode="clip") for offset in (-1, 0)
        )
        left_lcp, right_lcp = (
            self._common(query, starts, positions, lengths)
            for positions in (predecessors, successors)
        )
        return np.maximum(left_lcp, right_lcp), np.where(
            left_lcp > right_lcp, predecessors, successors
        )

    def maximal_matches(self, query, starts, lengths, min_lengths) -> np.ndarray:
        """Return all matches of at least ``min_lengths`` words that cannot be extended either way.

        The three rows hold the index into ``starts``, the position in the shard and the length.
        """
        first_ranks = self._search(query, starts, min_lengths, after_equals=False)
        counts = (
            self._search(query, starts, min_lengths, after_equals=True) - first_ranks
        )
        matches = [np.empty((3, 0), np.int64)]
        for batch in slice_by_weight(counts, _OCCURRENCE_BATCH_SIZE):
            query_indices = np.repeat(np.arange(batch.start, batch.stop), counts[batch])
            positions = self.order[ranges(first_ranks[batch], counts[batch])]
            is_left_maximal = (
                query[starts[query_indices] - 1] != self.symbols[positions - 1]
            )
            query_indices = query_indices[is_left_maximal]
            positions = positions[is_left_maximal]
            lcp = self._common(
                query, starts[query_indices], positions, lengths[query_indices]
            )
            matches.append(np.stack([query_indices, positions, lcp]))
        return np.concatenate(matches, axis=1)

"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards of a few megabytes, builds a word-level suffix array per
shard, and binary-searches it for every suffix of every benchmark item. Documents are not shuffled
if the benchmark fits in one block. Larger benchmarks are searched block by block.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from carestrata.llm.frames import (
    digest,
    doc_id,
    map_batches,
    cache_per_worker,
    text,
    make_text_udf,
    unpack_row_struct,
    row_struct,
)
from carestrata.llm.suffix_arrays import NO_WORD, SuffixArray
from carestrata.llm.texts import (
    Words,
    build_list_array,
    offsets_to_segment_ids,
    lookup_indices,
    sliced,
    build_struct_array,
)
from carestrata.operators.joins import join_skewed, union_all
from carestrata.sources.workspace import materialise

# Approximate size of each broadcast benchmark block.
BLOCK_BYTES = 8 << 20

_NORMALISATION_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
).lower()
_MATCH_SCHEMA = "struct<start: long, length: long, item_id: string, item_start: long>"


class _BenchmarkSuffixIndex:
    """Index of all item suffixes in one benchmark block."""

    def __init__(self, items: pa.Table):
        self._words = words = Words.of(
            items["text"].combine_chunks(), _NORMALISATION_TABLE
        )
        item_indices = offsets_to_segment_ids(words.bounds)
        self.item_ids = (
            items["item_id"].combine_chunks().dictionary_encode().take(item_indices)
        )
        self.starts = np.arange(len(item_indices)) + item_indices
        self.item_starts = np.arange(len(item_indices)) - words.bounds[item_indices]
        self.lengths = words.lengths[item_indices] - self.item_starts

    def spelled_for(self, shard: Words) -> np.ndarray:
        word_ids = lookup_indices(self._words.vocabulary, shard.vocabulary)[
            self._words.ids
        ]
        return np.insert(word_ids, self._words.bounds[1:], NO_WORD)


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Callable[[], _BenchmarkSuffixIndex]]:
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items_df = benchmark.select(item_id, text()).distinct()
    total_bytes = items_df.agg(
        F.sum(octet_length("text") + octet_length("item_id"))
    ).first()[0]
    num_blocks = ceil((total_bytes or 1) / block_bytes)
    for block_id in range(num_blocks):
        block_df = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        yield cache_per_worker(
            benchmark.sparkSession, _BenchmarkSuffixIndex, block_df.toArrow()
        )


def _search(get_block: Callable[[], _BenchmarkSuffixIndex], window: int) -> Column:
    """Return a struct of each document's ``n_words`` and ``matches`` against one benchmark block."""

    def search_shard(texts: pa.Array) -> pa.Array:
        suffixes = get_block()
        words = Words.of(texts, _NORMALISATION_TABLE)
        index = SuffixArray(words)
        query = suffixes.spelled_for(words)
        max_lengths, _ = index.longest_matches(query, suffixes.starts, suffixes.lengths)
        min_lengths = np.minimum(suffixes.item_starts + suffixes.lengths, window)
        hits = np.flatnonzero(max_lengths >= min_lengths)
        raw_matches = index.maximal_matches(
            query, suffixes.starts[hits], max_lengths[hits], min_lengths[hits]
        )
        hit_indices, positions, lengths = raw_matches[:, np.argsort(raw_matches[1])]
        doc_indices, starts = index.locate(positions)
        matches = build_struct_array(
            start=starts,
            length=lengths,
            item_id=suffixes.item_ids.take(hits[hit_indices]).dictionary_decode(),
            item_start=suffixes.item_starts[hits[hit_indices]],
        )
        return build_struct_array(
            n_words=words.lengths,
            matches=build_list_array(matches, doc_indices, len(texts)),
        )

    return make_text_udf(search_shard, f"n_words long, matches array<{_MATCH_SCHEMA}>")(
        text()
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    blocks = _broadcast_benchmark_blocks(benchmark, block_bytes)
    matches_df = docs.select(row_struct(), _search(next(blocks), window).alias("found"))
    matches_df = matches_df.select("row", "found.*")
    extra_match_dfs = []
    for get_block in blocks:
        block_matches_df = docs.select(
            digest(), explode(_search(get_block, window)["matches"]).alias("match")
        )
        extra_match_dfs.append(
            materialise(block_matches_df.distinct(), "benchmark-matches")
        )
    if extra_match_dfs:
        grouped_df = (
            union_all(extra_match_dfs)
            .groupBy("digest")
            .agg(collect_list("match").alias("more"))
        )
        matches_df = join_skewed(
            matches_df.select("*", digest("row.text")), grouped_df, ["digest"], "left"
        )
        matches_df = matches_df.withColumn(
            "matches", coalesce(concat("matches", "more"), "matches")
        )
    return matches_df.select("row", "n_words", sort_array("matches").alias("matches"))


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def merge_interval(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        newly_covered = end - greatest(acc["end"], match["start"])
        return struct(end.alias("end"), (acc["words"] + newly_covered).alias("words"))

    zero = lit(0).cast("bigint")
    return aggregate(
        matches, struct(zero.alias("end"), zero.alias("words")), merge_interval
    )["words"]


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, percent: float, block_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be positive")
    n_hit = col("n_hit")
    return (
        _find_matches(docs, benchmark, window, block_bytes)
        .withColumn("n_hit", _count_covered_words(col("matches")))
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= percent * col("n_words"))
        )
    )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: float = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``matches``, ``n_hit`` and ``contaminated`` columns to ``docs``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A match is a maximal verbatim run of
    at least ``window`` words from an item, or the entire item if it is shorter. Each match holds
    its ``start`` and ``length`` in document words, the ``item_id`` as a string, and ``item_start``.
    ``n_hit`` is the number of words covered by a match. A document is contaminated if ``n_hit`` is
    positive and at least ``percent`` % of its word count.

    Null and empty texts have no words and match nothing. Long texts are not truncated. Results
    depend only on a row's text, so null ids and duplicate rows get no special treatment. Benchmark
    items are deduplicated, and a null item id is treated as an empty string. Result columns replace
    input columns of the same name; other columns are preserved. An empty benchmark flags no rows,
    and empty input returns an empty DataFrame.
    """
    flagged_df = _compute_contamination(docs, benchmark, window, percent, block_bytes)
    return unpack_row_struct(flagged_df, "n_words", "matches", "n_hit", "contaminated")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: float = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows flagged by ``mark_contamination``, preserving the input columns."""
    flagged_df = _compute_contamination(docs, benchmark, window, percent, block_bytes)
    return unpack_row_struct(flagged_df.where("NOT contaminated"))


def find_longest_item_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the longest verbatim match for each benchmark item across all corpus shards.

    Each row has ``item_id``, ``length``, ``item_start``, and the ``doc_id`` and ``start`` of one
    occurrence of the match. Items that share no words with the corpus are omitted.
    """

    def find_longest_per_shard(
        get_block: Callable[[], _BenchmarkSuffixIndex],
    ) -> DataFrame:
        def search_partition(batches):
            for batch in sliced(batches):
                suffixes = get_block()
                words = Words.of(batch["text"], _NORMALISATION_TABLE)
                index = SuffixArray(words)
                query = suffixes.spelled_for(words)
                lengths, positions = index.longest_matches(
                    query, suffixes.starts, suffixes.lengths
                )
                best_indices = np.argsort(-lengths)[: np.count_nonzero(lengths)]
                item_codes = suffixes.item_ids.indices.to_numpy()
                best_indices = best_indices[
                    np.unique(item_codes[best_indices], return_index=True)[1]
                ]
                doc_indices, starts = index.locate(positions[best_indices])
                yield {
                    "item_id": suffixes.item_ids.take(best_indices).dictionary_decode(),
                    "length": lengths[best_indices],
                    "item_start": suffixes.item_starts[best_indices],
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                }

        schema_ddl = (
            "item_id string, length long, item_start long, doc_id long, start long"
        )
        return map_batches(docs.select(doc_id(), text()), search_partition, schema_ddl)

    matches_df = union_all(
        map(find_longest_per_shard, _broadcast_benchmark_blocks(benchmark, block_bytes))
    )
    longest_match = F.max(struct("length", "item_start", "doc_id", "start")).alias(
        "best"
    )
    return matches_df.groupBy("item_id").agg(longest_match).select("item_id", "best.*")

"""Score documents by their marginal probability under a unigram subword model.

Each text is tokenised into words (split on ASCII whitespace, A-Z lowercased) plus one end token. No
piece spans two words, so a document's marginal probability is the product of its words' marginals,
and each worker runs the forward algorithm once per distinct word.

The pieces come from an existing vocabulary and are fixed. Their scores are adapted to the corpus by
expectation-maximisation (EM) over all its distinct words, using the original scores as the prior.
"""

from math import log, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    inline,
    monotonically_increasing_id,
    octet_length,
    when,
    zeroifnull,
)

from carestrata.llm.frames import doc_id, map_batches, cache_per_worker, text
from carestrata.llm.lattice import UnigramModel, Vocabulary
from carestrata.llm.texts import (
    WordCache,
    Words,
    build_list_array,
    offsets_to_segment_ids,
    lookup_indices,
    sliced,
    build_struct_array,
    count_distinct_pairs,
)
from carestrata.sources.workspace import materialise

# A task flushes its partial word counts once it has buffered this many entries.
_MAX_WORDS_IN_MEMORY = 1 << 20

# Together with ``max_frequent_words``, this bounds the broadcast size in bytes.
_MAX_FREQUENT_WORD_LENGTH = 64

_PARTIAL_SCORE_SCHEMA = (
    "doc_id long, n_words long, log_marginal double, n_frequent long, frequent_sum double, "
    "rare array<struct<word: string, times: int>>"
)


class LanguageModel(NamedTuple):
    """Adapted piece probabilities, and the training counts of ``words`` (``word``, ``count``)."""

    vocabulary: Vocabulary
    end_probability: float
    words: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int


def _count_words(batches):
    """Yield partial word counts for a partition. The empty string represents the end token."""

    def merge_counts(partial_counts: list[pa.Table]) -> dict:
        totals = pa.concat_tables(partial_counts).group_by("word", use_threads=False)
        totals = totals.aggregate([("count", "sum")]).combine_chunks()
        return {"word": totals["word"].chunk(0), "count": totals["count_sum"].chunk(0)}

    buffer = []
    for batch in sliced(batches):
        words = Words.of(batch["text"])
        tokens = pa.concat_arrays([words.vocabulary.cast(pa.string()), pa.array([""])])
        counts = np.append(np.bincount(words.ids), len(batch))
        buffer.append(pa.table({"word": tokens, "count": counts}))
        if sum(map(len, buffer)) >= _MAX_WORDS_IN_MEMORY:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)


def _expected_piece_counts(words_df: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    pieces, probabilities = vocabulary
    get_model = cache_per_worker(
        words_df.sparkSession, UnigramModel, pieces, np.log(probabilities)
    )

    def compute_expected_counts(batches):
        counts = sum(
            get_model().expected_counts(b["word"], b["count"].to_numpy())
            for b in batches
        )
        if len(nonzero_ids := np.flatnonzero(counts)):
            yield {"piece": nonzero_ids, "count": counts[nonzero_ids]}

    counts_df = (
        map_batches(words_df, compute_expected_counts, "piece long, count double")
        .groupBy("piece")
        .sum("count")
    )
    piece_ids, totals = counts_df.toArrow().columns
    return np.bincount(piece_ids.to_numpy(), totals.to_numpy(), len(pieces))


def fit_language_model(
    training_docs: DataFrame,
    vocabulary: Vocabulary,
    num_iterations: int = 2,
    prior_weight: float = 10_000,
) -> LanguageModel:
    """Count the words in the training documents and adapt the vocabulary's scores using EM.

    The original scores act as a prior with a total pseudo-count of ``prior_weight``. They are used
    unchanged if ``num_iterations`` is 0 or there are no training documents. Input rows are not
    deduplicated.
    """
    counts_df = map_batches(
        training_docs.select(text()), _count_words, "word string, count long"
    )
    counts_df = materialise(
        counts_df.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    end_token_count = F.sum(when(col("word") == "", col("count")))
    totals = counts_df.agg(
        zeroifnull(end_token_count), zeroifnull(F.sum("count")), F.count("*")
    ).first()
    num_docs, num_tokens, num_distinct_tokens = totals

    words_df = counts_df.where("word <> ''")
    adapted_vocab = vocabulary
    total_pieces = num_tokens - num_docs
    for _ in range(num_iterations):
        piece_counts = _expected_piece_counts(words_df, adapted_vocab)
        total_pieces = piece_counts.sum()
        probabilities = (piece_counts + prior_weight * vocabulary.probabilities) / (
            total_pieces + prior_weight
        )
        adapted_vocab = Vocabulary(vocabulary.pieces, probabilities)
    end_probability = float((num_docs + 1) / (total_pieces + num_docs + 2))
    return LanguageModel(
        adapted_vocab,
        end_probability,
        words_df,
        num_docs,
        num_tokens,
        num_distinct_tokens,
    )


def _build_word_stats_cache(
    pieces: list[bytes], log_probabilities: np.ndarray, frequent: pa.Table
) -> WordCache:
    """Build a cache of each word's log marginal and training count (0 if not in ``frequent``)."""
    model = UnigramModel(pieces, log_probabilities)
    frequent_words = frequent["word"].combine_chunks()
    counts = np.append(frequent["count"].to_numpy(), 0)
    return WordCache(
        lambda words: build_struct_array(
            log_marginal=model.log_marginals(words),
            count=counts[lookup_indices(words, frequent_words)],
        )
    )


def _compute_partial_scores(
    docs: DataFrame, model: LanguageModel, max_frequent_words: int
) -> DataFrame:
    """Compute each document's map-side scores and list its ``rare`` words for a later join."""
    frequent = model.words.where(octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    min_count = model.tokens + 1
    remaining_capacity = max_frequent_words
    histogram_df = frequent.groupBy("count").agg(F.count("*")).orderBy(desc("count"))
    for count, num_words in histogram_df.take(max_frequent_words):
        if (remaining_capacity := remaining_capacity - num_words) >= 0:
            min_count = count
    frequent = frequent.where(col("count") >= min_count).toArrow()
    pieces, probabilities = model.vocabulary
    log_probabilities = np.log(probabilities * (1 - model.end_probability))
    get_stats_cache = cache_per_worker(
        docs.sparkSession, _build_word_stats_cache, pieces, log_probabilities, frequent
    )

    def score_partition(batches):
        for batch in sliced(batches):
            words, batch_size = Words.of(batch["text"]), len(batch)
            log_marginals, counts = (
                field.to_numpy()
                for field in get_stats_cache()(words.vocabulary).flatten()
            )
            doc_indices = offsets_to_segment_ids(words.bounds)
            is_rare = (counts == 0)[words.ids]
            rare_doc_indices, rare_ids, rare_counts = count_distinct_pairs(
                doc_indices[is_rare], words.ids[is_rare]
            )
            rare_words = build_struct_array(
                word=words.vocabulary.take(rare_ids), times=rare_counts
            )
            yield {
                "doc_id": batch["doc_id"],
                "n_words": words.lengths,
                "log_marginal": np.bincount(
                    doc_indices, log_marginals[words.ids], batch_size
                ),
                "n_frequent": words.lengths
                - np.bincount(doc_indices[is_rare], minlength=batch_size),
                "frequent_sum": np.bincount(
                    doc_indices, np.log10(counts + 1)[words.ids], batch_size
                ),
                "rare": build_list_array(rare_words, rare_doc_indices, batch_size),
            }

    return map_batches(
        docs.select(doc_id(), text()), score_partition, _PARTIAL_SCORE_SCHEMA
    )


def score_likelihood(
    docs: DataFrame, model: LanguageModel, max_frequent_words: int = 1 << 18
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and likelihood scores for each row.

    ``score`` is the log10 marginal probability of the text, and ``log_perplexity`` is
    ``-score / n_tokens``. ``base_score`` is the log10 probability under a word-level baseline with
    add-one smoothing, and ``n_known`` is the number of the text's tokens seen in training. Counts
    for up to ``max_frequent_words`` words are broadcast and the rest are joined; this limit does
    not affect the result.

    A null or empty text is scored as the end token alone. Long texts and words are not truncated,
    and byte fallback covers every character, so scores are always finite. Scores depend only on a
    row's text, regardless of its id or any duplicates. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    partial_df = _compute_partial_scores(docs, model, max_frequent_words)
    partial_df = materialise(
        partial_df.withColumn("row", monotonically_increasing_id()), "likelihoods"
    )
    rare_df = (
        partial_df.select("row", inline("rare"))
        .join(model.words, "word")
        .groupBy("row")
    )
    rare_df = rare_df.agg(
        F.sum("times").alias("n_rare"),
        F.sum(col("times") * F.log10(col("count") + 1)).alias("rare_sum"),
    )
    n_tokens = col("n_words") + 1
    log_numerator = (
        col("frequent_sum") + zeroifnull("rare_sum") + log10(model.documents + 1)
    )
    log_denominator = n_tokens * log10(model.tokens + model.distinct_tokens + 1)
    score = (col("log_marginal") + log(model.end_probability)) / log(10)
    return partial_df.join(rare_df, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("n_frequent") + zeroifnull("n_rare") + min(model.documents, 1)).alias(
            "n_known"
        ),
        (log_numerator - log_denominator).alias("base_score"),
        score.alias("score"),
        (-score / n_tokens).alias("log_perplexity"),
    )

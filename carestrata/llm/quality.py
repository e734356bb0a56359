"""Text quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over text statistics, made approximately normal by log and
log-odds transforms. Training needs only each class's count, sums and sums of products, so tasks
aggregate these over all labelled documents without sampling.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from carestrata.llm.frames import (
    map_batches,
    text,
    make_text_udf,
    unpack_row_struct,
    row_struct,
)
from carestrata.llm.lookups import get_labelled_texts
from carestrata.llm.texts import (
    Words,
    texts_to_buffer,
    build_list_array,
    offsets_to_segment_ids,
    sliced,
    count_distinct_pairs,
)

STATISTICS = (
    "words",
    "mean_word_length",
    "word_length_spread",
    "words_per_line",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)

_PUNCTUATION = ".,;:!?'\"()-"
_CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    _PUNCTUATION,
    "".join(char for char in string.punctuation if char not in _PUNCTUATION),
)
_KIND_OF_BYTE = bytes(
    sum(
        kind_id
        for kind_id, chars in enumerate(_CHARACTER_KINDS, 1)
        if chr(byte) in chars
    )
    for byte in range(256)
)

# Smooth ratios below roughly this value so that a single symbol doesn't make a text an outlier.
_LOG_ODDS_SMOOTHING = 0.02
_MIN_VARIANCE = 1e-3


def _log_odds(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    ratio = count / np.maximum(total, 1)
    return np.log((ratio + _LOG_ODDS_SMOOTHING) / (1 - ratio + _LOG_ODDS_SMOOTHING))


def _count_characters(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = texts_to_buffer(texts)
    kinds = np.frombuffer(data.tobytes().translate(_KIND_OF_BYTE), np.uint8)
    positions_by_kind = (
        np.flatnonzero(kinds == i + 1) for i in range(len(_CHARACTER_KINDS))
    )
    return [
        np.diff(np.searchsorted(positions, offsets)) for positions in positions_by_kind
    ]


def _count_duplicates(rows: np.ndarray, values: np.ndarray, n_texts: int) -> np.ndarray:
    distinct_rows, _, counts = count_distinct_pairs(rows, values)
    return np.bincount(distinct_rows, counts - 1, n_texts)


def _deduplicate_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the texts without duplicate lines, plus distinct and total non-empty line counts."""
    lines = Words.from_lists(pc.split_pattern(texts.cast(pa.string()), "\n"))
    rows = offsets_to_segment_ids(lines.bounds)
    first_indices = np.sort(np.unique(rows << 32 | lines.ids, return_index=True)[1])
    distinct_lines = build_list_array(
        lines.vocabulary.take(lines.ids[first_indices]), rows[first_indices], len(texts)
    )
    return (
        pc.binary_join(distinct_lines, "\n"),
        distinct_lines.value_lengths().to_numpy(),
        lines.lengths,
    )


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row of transformed ``STATISTICS`` per full text.

    Duplicate lines count only towards ``repeated_line_share``. Otherwise a header repeated as a
    footer would make a short page look highly repetitive.
    """
    texts, n_distinct_lines, n_lines = _deduplicate_lines(texts)
    words, n_texts = Words.of(texts), len(texts)
    rows = offsets_to_segment_ids(words.bounds)
    n_words = words.lengths
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids].astype(float)
    n_chars = np.bincount(rows, lengths, n_texts)
    mean_length = n_chars / np.maximum(n_words, 1)
    variance = (
        np.bincount(rows, lengths**2, n_texts) / np.maximum(n_words, 1) - mean_length**2
    )

    distinct_rows, _, counts = count_distinct_pairs(rows, words.ids)
    top_count = np.zeros(n_texts, np.int64)
    np.maximum.at(top_count, distinct_rows, counts)
    trigrams = words.ids
    for offset in (1, 2):
        ngram_keys = trigrams[:-1].astype(np.int64) << 32 | words.ids[offset:]
        trigrams = pa.array(ngram_keys).dictionary_encode().indices.to_numpy()
    in_same_text = rows[2:] == rows[:-2]

    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(mean_length),
            np.log1p(np.sqrt(np.maximum(variance, 0))),
            np.log1p(n_words / np.maximum(n_distinct_lines, 1)),
            *(_log_odds(count, n_chars) for count in _count_characters(texts)),
            _log_odds(np.bincount(rows, lengths <= 3, n_texts), n_words),
            _log_odds(np.bincount(distinct_rows, minlength=n_texts), n_words),
            _log_odds(top_count, n_words),
            _log_odds(
                _count_duplicates(
                    rows[2:][in_same_text], trigrams[in_same_text], n_texts
                ),
                n_words,
            ),
            _log_odds(n_lines - n_distinct_lines, n_lines),
        ]
    )


class Gaussian(NamedTuple):
    """A class density weighted by its prior, with a precomputed inverse Cholesky factor."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        mahalanobis = (((features - self.mean) @ self.inverse_factor.T) ** 2).sum(
            axis=1
        )
        return self.log_scale - mahalanobis / 2


class QualityModel(NamedTuple):
    bad: Gaussian
    good: Gaussian

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> "QualityModel":
        """Build a model from ``moments[label]``, the summed outer products of (1, features)."""
        counts = moments[:, 0, 0]
        # A class with no examples falls back to the other's moments, so only their priors differ.
        moments = np.where(counts[:, None, None] > 0, moments, moments.sum(axis=0))
        moments = moments / np.maximum(moments[:, :1, :1], 1)
        means = moments[:, 0, 1:]
        covariances = moments[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
        priors = (counts + 1) / (counts.sum() + 2)
        pooled = np.tensordot(priors, covariances, 1)
        target = np.diag(pooled.diagonal())
        ridge = _MIN_VARIANCE * np.eye(len(pooled))
        blended = (1 - pooling) * covariances + pooling * pooled
        regularised = (1 - shrinkage) * blended + shrinkage * target + ridge
        return cls(*map(Gaussian.of, priors, means, regularised))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        logits = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -logits))


def _accumulate_moments(batches):
    moments = np.zeros((2, 1 + len(STATISTICS), 1 + len(STATISTICS)))
    for batch in sliced(batches):
        features = np.insert(compute_text_statistics(batch["text"]), 0, 1, axis=1)
        for label in (0, 1):
            class_features = features[batch["label"].to_numpy() == label]
            moments[label] += class_features.T @ class_features
    yield {"cell": np.arange(moments.size), "value": moments.ravel()}


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.3, shrinkage: float = 0.1
) -> QualityModel:
    """Fit on all documents labelled 1 (good) or 0 (bad) in ``labels`` (``doc_id``, ``label``).

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk towards
    the pooled diagonal by ``shrinkage``. Null and conflicting labels are ignored, and duplicate
    labels count once. With only one class, every score is the smoothed prior; with none, it is 0.5.
    """
    partial_sums = map_batches(
        get_labelled_texts(docs, labels), _accumulate_moments, "cell long, value double"
    )
    moments = np.zeros((2, 1 + len(STATISTICS), 1 + len(STATISTICS)))
    for cell, value in partial_sums.groupBy("cell").sum("value").collect():
        moments.flat[cell] = value
    return QualityModel.from_moments(moments, pooling, shrinkage)


def _compute_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(compute_text_statistics(texts)))

    scores = make_text_udf(score_batch, "double")(text())
    return docs.select(row_struct(), scores.alias("score"))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the text is high quality. Requires no shuffle.

    A null text is scored as empty, with all counts 0. Long texts are not truncated. Identical
    texts get identical scores, regardless of id or duplication. An existing ``score`` column is
    replaced and other columns are preserved. Empty input produces empty output.
    """
    return unpack_row_struct(_compute_scores(docs, model), "score")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``threshold``, preserving the schema."""
    return unpack_row_struct(
        _compute_scores(docs, model).where(col("score") >= threshold)
    )

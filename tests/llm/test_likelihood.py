"""Tests for lattice sums and word counts against exhaustive segmentation and naive counting."""

import math
import random
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from carestrata.llm.lattice import UnigramModel, Vocabulary
from carestrata.llm.likelihood import fit_language_model, score_likelihood
from carestrata.llm.queries import SUBWORD_VOCABULARY
from carestrata.llm.tokens import get_vocabulary_path
from tests.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

PIECES = [" ", " a", " ab", "a", "b", "ab", "ba", "aba", "bbb", "é", "aé", "Ab", "a b"]
SMALL_VOCABULARY = Vocabulary.of(
    [(piece.encode(), 1 + n) for n, piece in enumerate(PIECES)]
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(get_vocabulary_path(SUBWORD_VOCABULARY))


def _segmentations(remaining: bytes) -> Iterator[list[int]]:
    if not remaining:
        yield []
    for length in range(1, len(remaining) + 1):
        if remaining[:length] in SMALL_VOCABULARY.pieces:
            piece_id = SMALL_VOCABULARY.pieces.index(remaining[:length])
            yield from (
                [piece_id, *suffix_ids]
                for suffix_ids in _segmentations(remaining[length:])
            )


def test_marginals_and_expected_counts_sum_over_all_segmentations():
    rng = random.Random(1)
    words = ["".join(rng.choices("aabbé😀", k=rng.randint(1, 9))) for _ in range(200)]
    counts = np.arange(1, 201)
    marginals = []
    expected = np.zeros(len(SMALL_VOCABULARY.pieces))
    for word, count in zip(words, counts):
        paths = [
            (p, SMALL_VOCABULARY.probabilities[p].prod())
            for p in _segmentations(f" {word}".encode())
        ]
        marginals.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            np.add.at(expected, path, count * weight / marginals[-1])
    model = UnigramModel(
        SMALL_VOCABULARY.pieces, np.log(SMALL_VOCABULARY.probabilities)
    )
    assert model.log_marginals(pa.array(words)) == pytest.approx(np.log(marginals))
    assert model.expected_counts(pa.array(words), counts) == pytest.approx(expected)


def test_vocabulary_converts_ranks_to_lowercase_piece_probabilities(vocabulary):
    probs = dict(zip(*vocabulary))
    assert sum(probs.values()) == pytest.approx(1)
    assert probs[b" the"] > probs[b" patient"] > 0 and b" The" not in probs


def _tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def _forward_log_likelihood(text: str | None, log_probs: dict[bytes, float]) -> float:
    normalised = b"".join(b" " + word for word in _tokenize(text)[:-1])
    forward = [0.0]
    for end in range(1, len(normalised) + 1):
        starts = (
            start
            for start in range(max(end - 16, 0), end)
            if normalised[start:end] in log_probs
        )
        path_scores = [
            forward[start] + log_probs[normalised[start:end]] for start in starts
        ]
        forward.append(np.logaddexp.reduce(path_scores))
    return forward[-1]


def test_scores_match_reference_forward_algorithm_and_word_counts(strained, vocabulary):
    rows = EDGE_CASE_ROWS + [
        (100 + n, generate_text(30, n, 400).title()) for n in range(60)
    ]
    train_rows = rows[:4] + rows[5:45]
    model = fit_language_model(documents(strained, train_rows), vocabulary)
    counts = Counter(token for _, text in train_rows for token in _tokenize(text))
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    pieces, probs = model.vocabulary
    log_probs = dict(zip(pieces, np.log(probs * (1 - model.end_probability))))
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(_tokenize(text)),
            "n_known": sum(token in counts for token in _tokenize(text)),
            "base_score": sum(
                math.log10((counts[token] + 1) / smoothed_total)
                for token in _tokenize(text)
            ),
            "score": float(_forward_log_likelihood(text, log_probs) / math.log(10))
            + math.log10(model.end_probability),
        }
        for doc_id, text in rows
    ]
    for n_frequent_words in (0, 50, 1 << 18):
        scored_df = score_likelihood(documents(strained, rows), model, n_frequent_words)
        assert_same_rows(collect_rows(scored_df.drop("log_perplexity")), expected)


def test_training_improves_held_out_likelihood(spark, vocabulary):
    train_df = documents(spark, [(n, generate_text(300, n)) for n in range(100)])
    held_out_df = documents(
        spark, [(1, generate_text(300, 999)), (2, "qzx jjq vvk " * 100)]
    )
    baseline_scores, trained_scores = (
        dict(
            collect_sorted_values(
                score_likelihood(held_out_df, model), "doc_id", "score"
            )
        )
        for model in (
            fit_language_model(train_df, vocabulary, passes) for passes in (0, 2)
        )
    )
    assert (
        trained_scores[1] > baseline_scores[1] and trained_scores[1] > trained_scores[2]
    )


def test_empty_training_set_preserves_initial_probabilities(spark, vocabulary):
    model = fit_language_model(documents(spark, []), vocabulary)
    assert model.vocabulary.probabilities == pytest.approx(vocabulary.probabilities)
    (row,) = collect_rows(score_likelihood(documents(spark, [(1, "a b")]), model))
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0)
    assert -math.inf < row["score"] < 0

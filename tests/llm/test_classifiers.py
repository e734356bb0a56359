"""Tests for the quality and toxicity classifiers. The abusive sentences are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from carestrata.llm import abuse_grammar as grammar
from carestrata.llm.quality import (
    STATISTICS,
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
    compute_text_statistics,
)
from carestrata.llm.toxicity import (
    ClauseMatcher,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from tests.compare import collect_sorted_values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    labels,
    generate_text,
)

EDGE_CASE_LABELS = [(None, 1), (1, None), (2, 0), (2, 1), (3, 7), (999_999, 0)]


def test_text_statistics_are_independent_of_batching():
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    per_text_stats = np.concatenate(
        [compute_text_statistics(pa.array([text])) for text in texts]
    )
    assert np.isfinite(per_text_stats).all()
    assert compute_text_statistics(pa.array(texts)) == pytest.approx(per_text_stats)


def test_repeated_line_changes_only_repeated_line_share():
    once, twice = compute_text_statistics(
        pa.array(["Our shop\nNew toys", "Our shop\nNew toys\nOur shop"])
    )
    assert np.array(STATISTICS)[once != twice].tolist() == ["repeated_line_share"]


def test_quality_scores_match_gaussian_posterior_with_covariance_shrinkage():
    rng = np.random.default_rng(1)
    classes = [
        rng.normal(size=(size, 3)) @ rng.normal(size=(3, 3)) for size in (49, 149)
    ]
    moments = np.stack([x.T @ x for x in (np.insert(x, 0, 1, axis=1) for x in classes)])
    points, densities = rng.normal(size=(20, 3)), []
    class_covariances = [np.cov(x.T, bias=True) for x in classes]
    pooled = 0.25 * class_covariances[0] + 0.75 * class_covariances[1]
    for prior, samples, covariance in zip((0.25, 0.75), classes, class_covariances):
        shrunk = 0.7 * (0.8 * covariance + 0.2 * pooled) + np.diag(
            0.3 * pooled.diagonal() + 1e-3
        )
        offsets = points - samples.mean(axis=0)
        distances = (offsets @ np.linalg.inv(shrunk) * offsets).sum(axis=1)
        densities.append(
            prior * np.exp(-distances / 2) / math.sqrt(np.linalg.det(shrunk))
        )
    model = QualityModel.from_moments(moments, pooling=0.2, shrinkage=0.3)
    assert model.probabilities(points) == pytest.approx(densities[1] / sum(densities))


def _make_quality_example(seed: int) -> tuple[str, int]:
    text = generate_text(40 + seed % 200, seed)
    low_quality = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{text[:12]} " * 50,
    ]
    return (low_quality[seed % 3], 0) if seed % 4 == 0 else (text, 1)


def _assert_one_score_per_text(scored_df, rows) -> None:
    actual = collect_sorted_values(scored_df, "doc_id", "text", "score", "label")
    assert sort_rows(row[:2] for row in actual) == sort_rows(rows)
    assert all(0 <= score <= 1 and label == "label" for _, _, score, label in actual)
    scores = {(text or "", round(score, 9)) for _, text, score, _ in actual}
    assert len(scores) == len({text or "" for _, text in rows})


def test_quality_filter_generalises_to_held_out_documents(strained):
    examples = {doc_id: _make_quality_example(doc_id) for doc_id in range(100, 700)}
    docs = documents(
        strained, [(doc_id, text) for doc_id, (text, _) in examples.items()]
    )
    train_labels = [
        (doc_id, label) for doc_id, (_, label) in examples.items() if doc_id < 500
    ]
    model = fit_quality_model(
        docs, labels(strained, train_labels + train_labels[:9] + EDGE_CASE_LABELS)
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_values(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, (_, label) in examples.items() if label
    ]
    _assert_one_score_per_text(
        score_quality(documents(strained, EDGE_CASE_ROWS), model), EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(4, 1), (7, 1)], 0.75)])
def test_quality_score_falls_back_to_prior_when_a_class_is_missing(spark, known, score):
    docs = documents(spark, EDGE_CASE_ROWS)
    scored_df = score_quality(
        docs, fit_quality_model(docs, labels(spark, known + EDGE_CASE_LABELS))
    )
    assert [
        actual for (actual,) in collect_sorted_values(scored_df, "score")
    ] == pytest.approx([score] * 15)


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("What an idiot.", [1]),
        ("YOU are an IDIOT! Nice day; moron", [2, 1]),
        ("Idiot, you", [2]),
        ("You went home and met some idiot", [1]),
        ("You aren’t an idiot", [0.2]),
        ("Not that. You idiot", [2]),
        ("She said that one day long ago you were an idiot", [0.3]),
        ("The word “idiot” is old, idiot", [1.15]),
        ("Take out the trash", [0.3]),
        ("I will kill you", [3]),
        ("I will never hurt you", [0.3]),
        ("Kill the process", [0.02]),
        ("An idiomatic phrase", []),
    ],
)
def test_clause_weights_reflect_target_negation_and_reported_speech(text, weights):
    (clauses,) = ClauseMatcher()(pa.array([text])).to_pylist()
    assert [clause["weight"] for clause in clauses] == pytest.approx(weights)


def test_matrix_weights_match_sum_over_cascade_paths():
    rng = random.Random(3)
    cascade = grammar.build_clause_grammar()
    words = {symbol: seeds.split()[0] for symbol, seeds in grammar.SEED_WORDS.items()}

    def path_sum(state, symbols: list[int]) -> float:
        if not symbols:
            return cascade.final(state)
        return sum(
            w * path_sum(dst, symbols[1:])
            for dst, _, w in cascade.arcs(state, symbols[0])
        )

    word_classes = [*grammar.WORD_CLASSES, *[grammar.OTHER] * 12]
    clauses = [rng.choices(word_classes, k=rng.randrange(25)) for _ in range(1_000)]
    texts = [
        " ".join(words.get(symbol, "plain") for symbol in clause) for clause in clauses
    ]
    matches_per_text = ClauseMatcher()(pa.array(texts)).to_pylist()
    actual = [
        sum(clause["weight"] for clause in matches) for matches in matches_per_text
    ]
    assert actual == pytest.approx(
        [path_sum(cascade.start, clause) for clause in clauses]
    )


def test_learns_insults_in_unknown_language_but_not_co_occurring_words(strained):
    def make_text(seed: int) -> str:
        insults = (
            f"grumv{'aeiouy'[(seed // 5 + n) % 6]}k" for n in range(3 * (seed % 5 == 0))
        )
        return ". ".join([generate_text(50, seed), *insults])

    near_duplicates = [
        (n, f"bystander {make_text(100)} {n}") for n in range(1_000, 1_030)
    ]
    rows = [
        *((n, make_text(n)) for n in range(100, 500)),
        (999, "bystander " * 9),
        *near_duplicates,
    ]
    train_labels = [(n, int(n % 5 == 0)) for n in range(100, 400)] + [
        (n, 1) for n, _ in near_duplicates
    ]
    docs = documents(strained, rows)
    model = fit_toxicity_model(docs, labels(strained, train_labels + EDGE_CASE_LABELS))
    flagged_df = score_toxicity(docs, model).where(
        "score >= 0.3 AND doc_id BETWEEN 400 AND 999"
    )
    assert collect_sorted_values(flagged_df, "doc_id") == [
        (n,) for n in range(400, 500, 5)
    ]
    assert model.harsh_stems == ("grumv",)


def _fit_test_toxicity_model(spark, toxic_texts: list[str]) -> ToxicityModel:
    texts = [
        *toxic_texts,
        *(generate_text(30, seed, vocabulary=50) for seed in range(60)),
    ]
    train_labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    return fit_toxicity_model(
        documents(spark, list(enumerate(texts))), labels(spark, train_labels)
    )


def test_near_duplicates_of_long_toxic_text_count_once(spark):
    abusive = [
        f"{generate_text(30, 100 + n, vocabulary=50)}. you grumvak" for n in range(5)
    ]
    long_text = generate_text(12_000, 1, vocabulary=10**9)
    model = _fit_test_toxicity_model(
        spark, abusive + [f"{long_text} {n}" for n in range(12)]
    )
    assert (model.insults, model.harsh_stems) == (("grumvak",), ())
    assert model[2:] == pytest.approx(
        _fit_test_toxicity_model(spark, [*abusive, long_text])[2:]
    )


def test_learns_insult_despite_many_higher_ranked_candidates(spark):
    """Dissimilar texts share ~50,000 terms. One of the three abusive texts has a near duplicate."""
    words = generate_text(12_000, 1, vocabulary=10**9).split()
    shuffled = [" ".join(random.Random(n).sample(words, len(words))) for n in range(4)]
    abusive = [f"{generate_text(90, 100 + n, vocabulary=50)} grumvak" for n in range(3)]
    assert (
        "grumvak"
        in _fit_test_toxicity_model(
            spark, [*shuffled, generate_text(90, 100, vocabulary=50), *abusive]
        ).insults
    )


def test_toxicity_model_falls_back_to_default_when_a_class_is_missing(spark):
    rows = [*EDGE_CASE_ROWS, (20, f"{generate_text(50_000, 1)} you idiot")]
    docs = documents(spark, rows)
    assert (
        fit_toxicity_model(docs, labels(spark, [(4, 0), *EDGE_CASE_LABELS]))
        == ToxicityModel()
    )
    assert fit_toxicity_model(docs, labels(spark, [(1, 0), (2, 1)])).insults == ()
    _assert_one_score_per_text(score_toxicity(docs), rows)
    assert collect_sorted_values(
        score_toxicity(docs).where("score >= 0.3"), "doc_id"
    ) == [(20,)]

"""Tests for the PII regex patterns and sequence tagger. All addresses and numbers are synthetic."""

import random
import re
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from carestrata.llm.personal_data import (
    CORE,
    find_personal_data,
    fit_tagger,
    label_with_patterns,
    redact_spans,
    predict_spans,
)
from carestrata.llm.private_patterns import passes_luhn, find_pattern_spans
from carestrata.llm.tagger import Tagger
from carestrata.session import create_small_dataframe
from tests.compare import collect_sorted_values
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text


def _extract_digits(text: str) -> list[str]:
    return re.findall("[0-9]", text)


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 16 <= len(_extract_digits(m)) <= 19
        and passes_luhn(_extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(_extract_digits(m)) <= 15),
}


def test_linear_time_patterns_match_reference_regexes():
    assert passes_luhn(list("79927398713")) and not passes_luhn(list("79927398718"))
    rng, seen_kinds = random.Random(1), set()
    fragments = [
        *"a@@..-+ (é_٣",
        "1",
        "0025",
        "256",
        ".7",
        "1.2",
        "4111 1111",
        "11111111",
        "b.c",
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        assert find_pattern_spans(text) == expected
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(REFERENCE_PATTERNS)
    assert not find_pattern_spans("a" * 300_000 + "@ " + "1" * 300_000 + ".1.1.1")


@pytest.fixture
def random_tagger() -> Tagger:
    rng = np.random.default_rng(2)
    return Tagger(*(w + rng.normal(0, 0.4, w.shape) for w in Tagger.untrained(2, 3, 2)))


def test_gradients_match_finite_differences(random_tagger):
    symbols = np.random.default_rng(3).integers(4, size=(6, 2))
    tags = np.array([[0, 1, 2, 2, 3, 0], [3, 4, 0, 0, 1, 2]]).T
    loss, gradient = random_tagger.loss_and_gradient(symbols, tags)
    for weights, analytic_grad in zip(random_tagger, gradient):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-7
            numeric_grad = (
                random_tagger.loss_and_gradient(symbols, tags)[0] - loss
            ) / 1e-7
            weights[index] -= 1e-7
            assert analytic_grad[index] == pytest.approx(numeric_grad, abs=1e-4)


def test_decoding_matches_exhaustive_search(random_tagger):
    emissions = np.random.default_rng(4).normal(size=(120, 5)) + [2, 0, 0, 0, 0]
    transitions = random_tagger.transition_scores

    def decode_brute_force(scores: np.ndarray) -> tuple[int, ...]:
        def score_sequence(tags) -> float:
            return (
                scores[range(len(tags)), tags].sum()
                + transitions[(0, *tags[:-1]), tags].sum()
            )

        return max(product(range(5), repeat=len(scores)), key=score_sequence)

    offsets = np.cumsum([0, *[1, 4, 2, 3] * 12])
    expected = [
        tag
        for start, end in pairwise(offsets)
        for tag in decode_brute_force(emissions[start:end])
    ]
    assert random_tagger.best_tags(emissions, offsets).tolist() == expected
    windows = emissions.reshape(30, 4, 5)
    has_spans = random_tagger.finds_spans(windows.transpose(1, 2, 0))
    assert (
        has_spans.tolist() == [any(decode_brute_force(window)) for window in windows]
        and 0 < has_spans.sum() < 30
    )


def _make_text_with_pii(seed: int) -> str:
    rng = random.Random(seed)
    pii_values = [
        f"{generate_text(1, seed)}.{rng.randrange(99)}@mail.example.org",
        ".".join(str(rng.randrange(256)) for _ in range(4)),
        str(rng.randrange(10**15, 10**16)),
        f"+1 ({rng.randrange(200, 999)}) 555-01{rng.randrange(10, 99)}",
    ]
    prefix = f"{generate_text(9, seed)}. {generate_text(3, -seed)}"
    suffix = f"{generate_text(2, 1)}, {generate_text(9, 2)}."
    return f"{prefix} {pii_values[seed % 4]} {suffix}"


@pytest.fixture(scope="module")
def tagger(spark) -> Tagger:
    rows = EDGE_CASE_ROWS + [(n, _make_text_with_pii(n)) for n in range(100, 700)]
    return fit_tagger(label_with_patterns(documents(spark, rows)))


def test_tagger_predicts_full_held_out_spans_across_window_boundaries(tagger):
    held_out_seeds = range(1_000, 1_360)
    texts = [
        f"é {generate_text(200, n)[: CORE - 110 + n % 90]} {_make_text_with_pii(n)}"
        for n in held_out_seeds
    ]
    expected = [find_pattern_spans(text, check_cards=False) for text in texts]
    assert sum(span.start < CORE < span.end for (span,) in expected) > 40
    actual = predict_spans(tagger, texts)
    assert sum(
        predicted == reference for predicted, reference in zip(actual, expected)
    ) >= 0.98 * len(texts)


def test_tagger_detects_formats_missed_by_patterns(strained, tagger):
    cases = {
        "Please call (415) 555-0132 after noon": "Please call [PHONE] after noon",
        "Zoë wrote to ada@example.org from 10.0.0.7": "Zoë wrote to [EMAIL] from [IP]",
        "the card 4111111111111112 was mistyped": "the card [CARD] was mistyped",
        "send it to 10.0.0.7@example.org now": "send it to [EMAIL] now",
        "Version 4.0 came out in 2019 with 12 fixes": "Version 4.0 came out in 2019 with 12 fixes",
    }
    docs = documents(strained, [*EDGE_CASE_ROWS, *((20, text) for text in cases)])
    tagged_df = find_personal_data(docs, tagger)
    redacted_df = tagged_df.select(
        "doc_id", redact_spans(col("text"), col("spans")).alias("clean")
    )
    assert collect_sorted_values(redacted_df, "*") == sort_rows(
        [*EDGE_CASE_ROWS, *((20, text) for text in cases.values())]
    )


def test_fit_tagger_ignores_invalid_labels(spark):
    spans = [None, ("email", None, 3), ("name", 0, 2), ("ip", 2, 99)]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    labelled_df = create_small_dataframe(spark, [("abc", spans), (None, None)], schema)
    assert predict_spans(fit_tagger(labelled_df, steps=5), ["", "a 10.0.0.1"]) == [
        [],
        [],
    ]

"""Tests for exact and near-duplicate detection against brute-force reference results."""

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carestrata.llm import golomb, minhash, similarity
from carestrata.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    find_candidate_ids,
)
from carestrata.llm.similarity import (
    SimilarityJoinSettings,
    drop_near_duplicates,
    find_similarity_classes,
)
from tests.compare import collect_sorted_values
from tests.llm.corpora import EDGE_CASE_ROWS, Rows, documents, sort_rows, generate_text


@given(st.lists(st.one_of(st.integers(0, 40), st.integers(0, 2**62)), min_size=1))
@settings(deadline=None, database=None)
def test_golomb_round_trip(values):
    assert golomb.decode(golomb.encode(np.sort(values))).tolist() == sorted(values)


def test_golomb_encoded_size_is_near_entropy_of_random_gaps():
    values = np.sort(np.random.default_rng(1).integers(10_000 << 10, size=10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 11.7


@pytest.mark.parametrize("spare_bits", [0, 10])
def test_exact_dedup_uses_byte_equality_despite_fingerprint_collisions(
    strained, spare_bits
):
    texts = [generate_text(5, 0 if n % 3 == 0 else n % 250) for n in range(400)] + [
        "é",
        "é",
        "one",
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(texts, 100))
    marked_df = mark_exact_duplicates(documents(strained, rows, 7), spare_bits)
    actual = collect_sorted_values(
        marked_df, "doc_id", "text", "keep_id", "group_size", "kept", "row"
    )
    groups = {
        t or "": [n for n, other in rows if (other or "") == (t or "")] for _, t in rows
    }
    keep_ids = {
        text: max(filter(None, ids), default=None) for text, ids in groups.items()
    }
    expected = [
        (n, text, keep_ids[text or ""], len(groups[text or ""])) for n, text in rows
    ]
    assert sort_rows(row[:4] for row in actual) == sort_rows(expected)
    assert sort_rows((row[1] or "", row[0]) for row in actual if row[4]) == sort_rows(
        keep_ids.items()
    )
    assert {row[5] for row in actual} == {"row"}


def test_candidate_ids_include_all_duplicates_with_few_false_positives(spark):
    docs = documents(spark, [(n, str(n % 4_990)) for n in range(5_000)], 6)
    candidate_ids = {
        doc_id
        for (doc_id,) in collect_sorted_values(find_candidate_ids(docs), "doc_id")
    }
    assert (
        candidate_ids >= {*range(10), *range(4_990, 5_000)} and len(candidate_ids) < 50
    )


def _shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def _jaccard(left: frozenset, right: frozenset) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def _classes(rows: Rows) -> list[tuple]:
    shingle_sets = [_shingles(text) for _, text in rows]
    link_counts = Counter()
    classes = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if _jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8:
            link_counts.update((a, b))
            merged = classes[a] | classes[b]
            for i in merged:
                classes[i] = merged
    class_ids = [
        min(filter(None, (rows[i][0] for i in group)), default=None)
        for group in classes
    ]
    return [
        (rows[i][0], class_ids[i], link_counts[i], len(classes[i]))
        for i in range(len(rows))
    ]


def _replace_words(text: str, positions, replacement: str) -> str:
    return " ".join(
        replacement if i in positions else word for i, word in enumerate(text.split())
    )


def _make_near_duplicate_rows() -> Rows:
    """Build a dense cluster, a long chain, partial overlaps and pairs exactly at the threshold."""
    rng = random.Random(4)
    cluster_text = generate_text(150, 10)
    chain_text = generate_text(300, 11)
    texts = [
        _replace_words(cluster_text, rng.sample(range(150), n % 4), f"edit{n}")
        for n in range(120)
    ]
    texts += [
        _replace_words(chain_text, range(0, 18 * n, 6), "changed") for n in range(16)
    ]
    texts += [
        f"{generate_text(60, 12)} {generate_text(12, 100 + n)}" for n in range(60)
    ]
    texts += [generate_text(n_words, 13) for n_words in (104, 84, 67)] + [
        cluster_text.upper().replace(" ", "\n ")
    ]
    return list(enumerate(texts, 100))


@pytest.mark.parametrize(
    "cell_texts", [1024, 16], ids=["whole buckets", "split buckets"]
)
def test_links_and_classes_match_brute_force(spark, cell_texts):
    rows = EDGE_CASE_ROWS + _make_near_duplicate_rows()
    config = replace(SimilarityJoinSettings(), cell_texts=cell_texts)
    actual = collect_sorted_values(
        find_similarity_classes(documents(spark, rows), config), "*"
    )
    assert sort_rows(row[:4] for row in actual) == sort_rows(_classes(rows))
    retained = [row for row in actual if row[4]]
    assert all(row[0] == row[1] for row in retained) and sum(
        row[3] for row in retained
    ) == len(rows)


def test_pair_similarity_is_at_least_min_of_lower_bounds():
    texts = pa.array(
        [text for _, text in _make_near_duplicate_rows()] + ["", "one", "one two"]
    )
    pairs = np.stack(np.triu_indices(len(texts), 1))
    similarities = minhash.exact_jaccard_similarities(texts, pairs, 5)
    for exemplars in (
        range(7),
        range(120, 127),
        range(130, 200, 10),
        [len(texts) - 3],
        [0, 150],
    ):
        lower_bounds = minhash.similarity_lower_bounds(
            texts, np.isin(np.arange(len(texts)), exemplars), 5
        )
        assert (similarities >= lower_bounds[pairs].min(axis=0)).all()


def test_dense_cluster_is_linked_without_pairwise_comparison(spark):
    rows = [
        (n, _replace_words(generate_text(150, 10), [n % 150], f"edit{n % 3_000}"))
        for n in range(3_300)
    ]
    with patch.object(similarity, "_pruned", wraps=similarity._pruned) as prune_spy:
        classes_df = find_similarity_classes(documents(spark, rows))
    assert (
        collect_sorted_values(classes_df, "class_id", "n_links", "class_size")
        == [(0, 3_299, 3_300)] * 3_300
    )
    assert prune_spy.call_args.args[0].isEmpty()


def test_dedup_keeps_one_row_per_class_and_preserves_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    for deduplicate, expected_ids in (
        (drop_exact_duplicates, [2, 3, 4, 5, 6, 7, 8, 8, None, 2**63 - 1]),
        (drop_near_duplicates, [1, 4, 5, 6, 7, 8, 8, None, -(2**63)]),
    ):
        deduped_df = deduplicate(docs)
        assert deduped_df.dtypes == docs.dtypes
        assert collect_sorted_values(deduped_df, "doc_id", "kept") == sort_rows(
            (n, "kept") for n in expected_ids
        )


def test_posterior_matches_numerical_integration_with_uniform_prior():
    grid = (np.arange(100_000) + 0.5) / 100_000
    for n_matches in (0, 20, 26, 32):
        density = grid**n_matches * (1 - grid) ** (32 - n_matches)
        expected = density[grid >= 0.8].sum() / density.sum()
        assert minhash.posterior_above_threshold(0.8, 32)[n_matches] == pytest.approx(
            expected, rel=1e-4
        )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    texts = pa.array(
        [
            generate_text(n_words, seed)
            for seed in range(2_000)
            for n_words in (104, 84, 44)
        ]
    )
    base_idx = np.arange(0, len(texts), 3)
    similar_pairs = np.stack([base_idx, base_idx + 1])
    dissimilar_pairs = np.stack([base_idx, base_idx + 2])
    assert set(minhash.exact_jaccard_similarities(texts, similar_pairs, 5)) == {0.8}
    signatures = minhash.signatures(texts, 5, 252, 0)
    schedule = minhash.build_pruning_schedule(0.8, 1e-7, 252)
    match_rates = (signatures[similar_pairs[0]] == signatures[similar_pairs[1]]).mean(
        axis=1
    )
    assert (match_rates.mean(), match_rates.std()) == pytest.approx(
        (0.8, 0.0252), abs=0.002
    )
    assert (
        minhash.prune_candidate_pairs(signatures, similar_pairs, schedule).shape
        == similar_pairs.shape
    )
    assert not minhash.prune_candidate_pairs(
        signatures, dissimilar_pairs, schedule
    ).size

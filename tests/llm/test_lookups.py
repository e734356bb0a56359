"""Tests for joins against lookup tables that are too large to broadcast."""

import pytest

from carestrata.llm import lookups
from carestrata.llm.exact_dedup import mark_exact_duplicates
from carestrata.llm.lookups import LookupTable, get_labelled_texts
from carestrata.llm.similarity import drop_near_duplicates
from tests.compare import collect_sorted_values
from tests.llm.corpora import EDGE_CASE_ROWS, documents, labels, generate_text


def _make_doc_ids_df(spark, *range_args):
    return spark.range(*range_args).toDF("doc_id")


def test_prefilter_passes_all_keys_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", 10)
    lookup = LookupTable(_make_doc_ids_df(spark, 0, 100_000, 10), ["doc_id"], "keys")
    candidates_df, unmatched_df = lookup.sift(_make_doc_ids_df(spark, 100_000))
    assert candidates_df.where("doc_id % 10 = 0").count() == 10_000
    assert candidates_df.count() == 100_000 - unmatched_df.count() < 11_500


def test_prefilter_is_skipped_when_false_positive_rate_is_too_high(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", 10)
    monkeypatch.setattr(lookups, "MAX_FILTER_PAGES", 1)
    docs = _make_doc_ids_df(spark, 50_000)
    candidates_df, unmatched_df = LookupTable(
        _make_doc_ids_df(spark, 20_000), ["doc_id"], "keys"
    ).sift(docs)
    assert candidates_df is docs and unmatched_df.isEmpty()


def _join_labels(docs):
    return get_labelled_texts(
        docs, labels(docs.sparkSession, [(None, 1), (1, 0), (8, 1), (150, 0)])
    )


@pytest.mark.parametrize(
    "operator", [mark_exact_duplicates, drop_near_duplicates, _join_labels]
)
def test_prefiltered_join_matches_broadcast_join(spark, monkeypatch, operator):
    docs = documents(
        spark,
        EDGE_CASE_ROWS + [(n, generate_text(20, n % 170)) for n in range(100, 300)],
    )
    broadcast_result = collect_sorted_values(operator(docs), "*")
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", 0)
    assert collect_sorted_values(operator(docs), "*") == broadcast_result

"""Tests for suffix arrays and benchmark matching against brute-force implementations."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carestrata.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_longest_item_matches,
    mark_contamination,
)
from carestrata.llm.suffix_arrays import sort_suffixes
from carestrata.session import create_small_dataframe
from tests.compare import collect_rows, collect_sorted_values
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text


@given(st.lists(st.integers(0, 2), max_size=70))
@settings(deadline=None, database=None)
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert sort_suffixes(np.array(symbols)).tolist() == expected


def _make_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def _words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def _find_benchmark_overlap(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple[int, int, list[str]]:
    words = _words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in ((item_id, _words(item)) for item_id, item in items):
        width = min(len(item), ngram_size)
        ngrams = {
            item[start : start + width] for start in range(len(item) - width + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                matched_positions.update(range(start, start + width))
                matched_item_ids.add("" if item_id is None else str(item_id))
    return len(words), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(
    "block_bytes", [BLOCK_BYTES, 400], ids=["one block", "several"]
)
def test_benchmark_overlap_matches_brute_force_ngram_scan(strained, block_bytes):
    rng = random.Random(2)
    rows = EDGE_CASE_ROWS + [
        (100 + n, generate_text(rng.randrange(40), n, vocabulary=3)) for n in range(200)
    ]
    rows += [(400, "a " * 50), (401, "across two"), (402, "documents")]
    items = [
        (n % 9, generate_text(rng.randrange(4, 14), 500 + n, vocabulary=3))
        for n in range(12)
    ]
    items += [
        (20, generate_text(30, 1)),
        (20, generate_text(30, 1)),
        (None, "ZOë, SAID"),
        (21, None),
        (22, "?!"),
    ]
    items += [(23, "a " * 9), (24, "across two documents"), (25, generate_text(40, 2))]
    docs = documents(strained, rows)
    marked_df = mark_contamination(
        docs, _make_benchmark_df(strained, items), 6, block_bytes=block_bytes
    )
    actual = [
        (
            r["doc_id"],
            r["n_words"],
            r["n_hit"],
            sorted({m["item_id"] for m in r["matches"]}),
        )
        for r in collect_rows(marked_df)
    ]
    assert sort_rows(actual) == sort_rows(
        (n, *_find_benchmark_overlap(text, items, 6)) for n, text in rows
    )


def test_drops_documents_at_five_percent_overlap_and_reports_match_positions(spark):
    item = generate_text(30, 7).split()
    rows = [
        (1, "x " * 247 + " ".join(item[5:18])),
        (2, "x " * 248 + " ".join(item[5:18])),
        (3, " ".join(item[:12])),
        (4, "x " * 400 + " - ".join(item[10:]).upper()),
    ]
    docs = documents(spark, rows)
    benchmark = _make_benchmark_df(spark, [(9, " ".join(item)), (8, "zzz")])
    matches = dict(
        collect_sorted_values(mark_contamination(docs, benchmark), "doc_id", "matches")
    )
    assert matches[1] == [{"start": 247, "length": 13, "item_id": "9", "item_start": 5}]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes and collect_sorted_values(
        clean_df, "doc_id"
    ) == [(2,), (3,), (4,)]
    assert collect_sorted_values(find_longest_item_matches(docs, benchmark), "*") == [
        ("9", 20, 10, 4, 400)
    ]


def test_empty_benchmark_keeps_all_documents(spark):
    assert (
        drop_contaminated(
            documents(spark, EDGE_CASE_ROWS), _make_benchmark_df(spark, [])
        ).count()
        == 15
    )

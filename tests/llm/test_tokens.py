"""Tests for tokenisation, packing and token storage against the reference tokenizer and naive first-fit."""

import random
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carestrata.llm import pfor
from carestrata.llm.packing import (
    TournamentTree,
    pack_documents,
    build_padded_sequences,
)
from carestrata.llm.queries import TOKENIZER
from carestrata.llm.texts import WordCache
from carestrata.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from carestrata.llm.tokens import (
    Encoder,
    read_tokenizer_definition,
    get_vocabulary_path,
)
from tests.compare import collect_rows, collect_sorted_values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    token_ids,
    unpack_token_ids,
)

FRAGMENTS = [*"ab'sZ1 \n\t\x1c,.|<_é \u0085 　 à😀", "  ", "'ll", "<|endoftext|>"]


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(1)
    encoder = Encoder(read_tokenizer_definition(get_vocabulary_path(name)), 7)
    for _ in range(2):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(4_000)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [token_ids(text, 7, name) for text in texts]


def test_word_cache_returns_correct_values_when_full():
    cache = WordCache(
        lambda words: pa.array([len(w) for w in words.to_pylist()], pa.int64()),
        capacity=2,
    )
    for words in (["a", "bb"], ["ccc", "a"], ["bb", "dddd", "ccc"], []):
        assert cache(pa.array(words, pa.large_string())).to_pylist() == list(
            map(len, words)
        )


def _first_fit(sizes: list[int], capacity: int) -> list[tuple[int, int]]:
    bin_loads, placements = [0] * len(sizes), []
    for size in sizes:
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + size <= capacity
        )
        placements.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += size
    return placements


@given(st.lists(st.integers(1, 20), max_size=80))
@settings(deadline=None, database=None)
def test_tournament_tree_matches_naive_first_fit(sizes):
    assert list(map(TournamentTree(20).place, sizes)) == _first_fit(sizes, 20)


def test_each_token_is_packed_once_by_first_fit_decreasing(strained):
    rows = EDGE_CASE_ROWS + [(100 + n, generate_text(n % 70, n)) for n in range(300)]
    packed_df = pack_documents(
        documents(strained, rows), get_vocabulary_path(TOKENIZER), 64, 0, 200
    )
    pieces = collect_rows(packed_df)
    expected = [
        (doc_id, start, len(ids), ids[start : start + 64])
        for doc_id, ids in ((doc_id, token_ids(text, 0)) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    ]
    actual = [
        (p["doc_id"], p["start"], p["doc_tokens"], unpack_token_ids(p["ids"]))
        for p in pieces
    ]
    assert sort_rows(actual) == sort_rows(expected)

    groups = defaultdict(list)
    for piece in pieces:
        group_id, sequence_index = divmod(piece["sequence_id"], 1 << 32)
        groups[group_id].append((-piece["length"], sequence_index, piece["offset"]))
    assert len(groups) > 3
    for members in map(sorted, groups.values()):
        assert [member[1:] for member in members] == _first_fit(
            [-m[0] for m in members], 64
        )


def test_packing_is_independent_of_input_partitioning(spark):
    rows = [(n, generate_text(9, n % 20)) for n in range(200)]
    tokenizer_path = get_vocabulary_path(TOKENIZER)
    expected_df, actual_df = (
        pack_documents(documents(spark, rows, n), tokenizer_path, 64, 0, 50)
        for n in (1, 5)
    )
    assert collect_sorted_values(expected_df, "*") == collect_sorted_values(
        actual_df, "*"
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [(1, " a" * 7), (2, " b" * 8)]
    packed_df = pack_documents(
        documents(spark, rows), get_vocabulary_path(TOKENIZER), 16, end_id=70_000
    )
    sequences = collect_sorted_values(
        build_padded_sequences(packed_df, 16, pad_id=9), "n_tokens", "ids"
    )
    assert [(n_tokens, unpack_token_ids(ids)) for n_tokens, ids in sequences] == [
        (8, token_ids(" a" * 7, 70_000)),
        (9, token_ids(" b" * 8, 70_000) + [9] * 7),
    ]


@given(
    st.lists(
        st.one_of(st.integers(500, 520), st.integers(0, 2**32 - 1)),
        min_size=1,
        max_size=400,
    ),
    st.sampled_from([0, 50, 90, 100]),
)
@settings(deadline=None, database=None)
def test_pfor_round_trip(values, percentile):
    encoded, block_offsets = pfor.encode(np.array(values, np.uint32), percentile)
    assert pfor.decode(encoded, block_offsets)[: len(values)].tolist() == values
    last_block = values[(len(block_offsets) - 1) * pfor.BLOCK_SIZE :]
    assert (
        pfor.decode(encoded, block_offsets[-1:])[: len(last_block)].tolist()
        == last_block
    )


def test_pfor_stores_outliers_as_exceptions_without_increasing_bit_width():
    values = 1_000_000 + np.arange(128, dtype=np.uint32) % 8
    values[[5, 77]] += 2_000
    assert len(pfor.encode(values)[0]) == 7 + 128 * 3 // 8 + 2 * 2
    assert len(pfor.encode(values, percentile=100)[0]) == 7 + 128 * 11 // 8


def test_token_files_round_trip_in_doc_id_order(strained, tmp_path):
    rows = EDGE_CASE_ROWS + [(400 - n, generate_text(n, n)) for n in range(300)]
    path = str(tmp_path / "ids")
    tokenizer_path = get_vocabulary_path(TOKENIZER)
    write_token_files(
        documents(strained, rows), path, tokenizer_path, 2, segment_tokens=1_000
    )
    stored_rows = sorted(
        collect_rows(read_token_files(strained, path)), key=lambda row: row["start"]
    )
    actual = [(row["doc_id"], unpack_token_ids(row["ids"])) for row in stored_rows]
    assert sort_rows(actual) == sort_rows(
        (doc_id, token_ids(text, 2)) for doc_id, text in rows
    )
    assert [doc_id for doc_id, _ in actual] == [None] * 3 + sorted(
        n for n, _ in rows if n
    )
    assert [row["start"] for row in stored_rows] == [
        0,
        *accumulate(r["n_tokens"] for r in stored_rows[:-1]),
    ]

    stream = [token for _, ids in actual for token in ids]
    for start, stop in ((130, 131), (len(stream) - 5_000, len(stream) + 9), (7, 7)):
        chunks = sorted(
            collect_sorted_values(
                read_token_range(strained, path, start, stop), "start", "ids"
            )
        )
        assert (
            unpack_token_ids(b"".join(ids for _, ids in chunks)) == stream[start:stop]
        )


def test_empty_input_produces_no_pieces_and_empty_token_stream(spark, tmp_path):
    empty_df = documents(spark, [])
    tokenizer_path = get_vocabulary_path(TOKENIZER)
    assert pack_documents(empty_df, tokenizer_path).isEmpty()
    write_token_files(empty_df, str(tmp_path), tokenizer_path, 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()

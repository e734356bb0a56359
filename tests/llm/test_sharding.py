"""Tests that shards are balanced, sorted and contiguously numbered."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, repeat, when

from carestrata.llm.sharding import shard_documents, write_shards
from tests.compare import get_physical_plan, collect_rows, collect_sorted_values
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows


def _collect_shard_assignments(sharded_df) -> list[dict]:
    rows = sorted(collect_rows(sharded_df), key=lambda row: (row["shard"], row["slot"]))
    rows_per_shard = Counter(row["shard"] for row in rows)
    assert [row["slot"] for row in rows] == [
        slot for n in rows_per_shard.values() for slot in range(n)
    ]
    return rows


def _bytes_per_shard(rows: list[dict]) -> Counter:
    shard_bytes = Counter()
    for row in rows:
        shard_bytes[row["shard"]] += row["size"]
    return shard_bytes


def test_skewed_keys_produce_sorted_shards_balanced_within_tolerance(spark):
    shifted_id = col("id") - 9_000
    docs = spark.range(30_000).select(
        (shifted_id * shifted_id * shifted_id).alias("doc_id"),
        repeat(lit("é"), (col("id") / 1_000).cast("int")).alias("text"),
    )
    rows = _collect_shard_assignments(
        shard_documents(docs, 3, [col("doc_id")], tolerance=0.001)
    )
    assert [row["doc_id"] for row in rows] == [(n - 9_000) ** 3 for n in range(30_000)]
    shard_bytes = _bytes_per_shard(rows)
    assert list(shard_bytes.values()) == pytest.approx(
        [shard_bytes.total() / 3] * 3, rel=0.002
    )


def test_only_oversized_duplicate_group_is_split_across_shards(spark):
    group_id = when(col("id") % 3 == 0, -1).otherwise(col("id") % 3_000)
    docs = spark.range(30_000).select("id", md5(F.bin(group_id))).toDF("doc_id", "text")
    rows = _collect_shard_assignments(shard_documents(docs, 8))
    shard_bytes = _bytes_per_shard(rows)
    assert list(shard_bytes.values()) == pytest.approx(
        [shard_bytes.total() / 8] * 8, rel=0.02
    )
    shards_per_text = Counter(
        text for text, _ in {(row["text"], row["shard"]) for row in rows}
    )
    assert sum(n_shards > 1 for n_shards in shards_per_text.values()) == 1


def test_edge_case_rows_are_sharded_and_written(spark, tmp_path):
    sharded_df = shard_documents(documents(spark, EDGE_CASE_ROWS), 4)
    actual = [
        (row["doc_id"], row["text"], row["size"], row["key"])
        for row in _collect_shard_assignments(sharded_df)
    ]
    expected = [
        (n, text, len((text or "").encode()) + 1, "key") for n, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(actual) == sort_rows(expected)
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_values(stored_df, "doc_id", "shard") == collect_sorted_values(
        sharded_df, "doc_id", "shard"
    )
    assert shard_documents(documents(spark, []), 4).isEmpty()


def test_plan_has_single_shuffle_and_no_python_udfs(spark):
    docs = spark.range(100).select(col("id").alias("doc_id"), F.bin("id").alias("text"))
    plan_nodes = re.findall(
        "Exchange|Python|Arrow|Pandas", get_physical_plan(shard_documents(docs, 2))
    )
    assert plan_nodes == ["Exchange"]

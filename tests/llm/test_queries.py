"""Tests for the named corpus jobs and the pipeline on sample, edge-case and empty inputs."""

import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from carestrata.llm import queries
from carestrata.llm.private_patterns import find_pattern_spans
from carestrata.session import run_concurrently
from carestrata.sources.workspace import materialise
from carestrata.specs import has_spec, spec_sql
from tests.compare import assert_same_rows, collect_rows, run_sql, collect_sorted_values
from tests.llm.corpora import EDGE_CASE_ROWS, documents, token_ids, unpack_token_ids

JOBS = {
    job.__name__: job
    for job in (
        queries.packed_pieces,
        queries.document_likelihoods,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.balanced_shards,
        queries.benchmark_overlap,
        queries.stored_token_ids,
        queries.personal_data_spans,
        queries.near_duplicate_classes,
        queries.exact_duplicate_groups,
        corpus_pipeline.run,
    )
}


def _run_all_jobs(spark, data_dir: Path) -> dict[str, list[dict]]:
    results = run_concurrently(
        spark, lambda job: collect_rows(job(spark, str(data_dir))), JOBS.values()
    )
    return dict(zip(JOBS, results))


@pytest.fixture(scope="module")
def sample(test_data) -> Path:
    return test_data / "sf0.01"


@pytest.fixture(scope="module")
def empty(sample, tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("no-documents")
    for filename in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(sample / filename)[:0], data_dir / filename)
    return data_dir


@pytest.fixture(scope="module")
def results(spark, sample) -> dict[str, list[dict]]:
    return _run_all_jobs(spark, sample)


def _read_column_by_doc_id(data_dir: Path, filename: str, column: str) -> dict:
    return {
        row["doc_id"]: row[column]
        for row in pq.read_table(data_dir / filename).to_pylist()
    }


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return _read_column_by_doc_id(sample, "documents.parquet", "text")


def _checksum(ids: list[int]) -> int:
    return zlib.crc32(b"".join(token.to_bytes(4, "little") for token in ids))


@pytest.mark.parametrize("name", list(filter(has_spec, JOBS)))
def test_result_matches_sql_spec(results, sample, name):
    columns, expected = run_sql(spec_sql(name), sample)
    assert list(results[name][0]) == columns
    assert_same_rows(results[name], expected)


def test_checksums_match_source_texts_and_token_ids(results, texts):
    for row in results["balanced_shards"]:
        assert row["text_crc32"] == zlib.crc32(texts[row["doc_id"]].encode())
    for row in results["stored_token_ids"]:
        assert row["ids_crc32"] == _checksum(token_ids(texts[row["doc_id"]], 2))
    for row in results["packed_pieces"]:
        ids = token_ids(texts[row["doc_id"]], 0)
        assert row["ids_crc32"] == _checksum(ids[row["start"] :][: row["length"]])
    sequence_ids = {row["sequence_id"] for row in results["packed_pieces"]}
    assert sum(row["length"] for row in results["packed_pieces"]) > 0.99 * 1024 * len(
        sequence_ids
    )


def test_jobs_return_one_row_per_document(results, texts):
    for name in set(JOBS) - {"packed_pieces", "run"}:
        assert sorted(row["doc_id"] for row in results[name]) == sorted(texts)


@pytest.mark.parametrize(
    ("name", "label", "fold", "accuracy"),
    [
        ("quality_scores", "quality", (3, 1), 0.98),
        ("toxicity_scores", "toxic", (4, 2), 0.93),
    ],
)
def test_classifiers_meet_held_out_accuracy_threshold(
    results, sample, name, label, fold, accuracy
):
    true_labels = _read_column_by_doc_id(sample, "labels.parquet", label)
    for row in results[name]:
        assert row["held_out"] == (
            zlib.crc32(b"%d" % row["doc_id"]) % fold[0] == fold[1]
        )
    held_out = [
        row for row in results[name] if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert sum(
        r["predicted"] == true_labels[r["doc_id"]] for r in held_out
    ) >= accuracy * len(held_out)


def test_language_model_counts_only_training_documents(results):
    rows = results["document_likelihoods"]
    train_rows = [row for row in rows if zlib.crc32(b"%d" % row["doc_id"]) % 7 != 2]
    assert {row["train_tokens"] for row in rows} == {
        sum(row["n_tokens"] for row in train_rows)
    }
    assert all(
        row["n_known"] == row["n_tokens"] and not row["held_out"] for row in train_rows
    )


def test_pii_spans_include_pattern_matches_and_are_empty_without_digits(results, texts):
    for row in results["personal_data_spans"]:
        text = texts[row["doc_id"]]
        pattern_spans = find_pattern_spans(text)
        assert {"%s:%d:%d" % span for span in pattern_spans} <= set(
            row["spans"].split(",")
        )
        assert all(
            row[f"n_{kind}"] == n
            for kind, n in Counter(s.kind for s in pattern_spans).items()
        )
        assert any(map(str.isdigit, text)) or not row["spans"]


def test_pipeline_packs_high_quality_deduplicated_uncontaminated_documents(
    results, texts
):
    tokens_by_doc = {}
    for row in sorted(results["run"], key=lambda row: row["start"]):
        tokens_by_doc.setdefault(row["doc_id"], []).extend(unpack_token_ids(row["ids"]))
    assert tokens_by_doc == {
        doc_id: token_ids(texts[doc_id], 0) for doc_id in tokens_by_doc
    }

    class_by_doc = {
        row["doc_id"]: row["class_id"] for row in results["near_duplicate_classes"]
    }
    rejected_ids = {
        row["doc_id"] for row in results["quality_scores"] if not row["predicted"]
    }
    rejected_ids |= {
        row["doc_id"] for row in results["benchmark_overlap"] if row["contaminated"]
    }
    retained_per_class = Counter(map(class_by_doc.get, tokens_by_doc))
    assert not rejected_ids & set(tokens_by_doc) and set(
        retained_per_class.values()
    ) == {1}
    assert set(class_by_doc.values()) - set(map(class_by_doc.get, rejected_ids)) <= set(
        retained_per_class
    )


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, empty):
    docs = documents(spark, EDGE_CASE_ROWS).withColumn("lang", lit(None).cast("string"))
    counts = []
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialise(stage(spark, docs, str(empty)), name)
        assert filtered_df.dtypes == docs.dtypes
        counts.append((docs := filtered_df).count())
    assert counts == [15, 10, 9, 9]
    first_pieces_df = pack(spark, docs, str(empty)).where("start = 0")
    assert collect_sorted_values(first_pieces_df, "doc_id") == collect_sorted_values(
        docs, "doc_id"
    )


def test_empty_input_returns_no_rows(spark, empty):
    assert _run_all_jobs(spark, empty) == dict.fromkeys(JOBS, [])

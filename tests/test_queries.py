"""Test named jobs on realistic, edge-case and empty feeds, and the layers on edge-case tables."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from hashlib import sha256
from itertools import combinations, pairwise
from statistics import fmean, median

import numpy as np
import pytest

from carestrata.catalog import get_queries
from carestrata.plans.end_to_end import LAYERS
from carestrata.specs import spec_sql
from tests.compare import assert_same_rows, parametrize_job_results, fetch_sql_rows

MODEL_FEEDS = ("large", "awkward", "empty")


def _fetch_spec_rows(name: str, result) -> list[dict]:
    return fetch_sql_rows(spec_sql(name), result.data_dir)


def _drop_columns(rows: list[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def _sorted_groups(
    rows: list[dict], value_col: str, *group_keys: str
) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in group_keys)].append(row[value_col])
    return {key: sorted(values) for key, values in groups.items()}


def _assert_near_rank(estimate: float, values: list[float], quantile: float) -> None:
    assert estimate in values
    assert bisect_left(values, estimate) / len(values) <= quantile + 0.005
    assert bisect_right(values, estimate) / len(values) >= quantile - 0.005


@parametrize_job_results(
    "bronze_ingest_patients", "bronze_ingest_observations", "bronze_ingest_encounters"
)
def test_bronze_ingests_all_lines_with_same_timestamp(result):
    expected = _fetch_spec_rows(result.name.replace("bronze_ingest", "parsed"), result)
    assert_same_rows(
        _drop_columns(result.rows, "_ingest_timestamp"),
        _drop_columns(expected, "delivered_at"),
    )
    assert len({row["_ingest_timestamp"] for row in result.rows} - {None}) == min(
        len(expected), 1
    )


@parametrize_job_results("stream_bronze_ingest")
def test_streaming_bronze_ingests_each_line_exactly_once(result):
    expected = fetch_sql_rows(
        "SELECT line AS _raw, source_file AS _source_file, resource_type AS _resource_type, "
        f"batch_id AS _batch_id FROM ({spec_sql('delivered_lines')})",
        result.data_dir,
    )
    assert_same_rows(_drop_columns(result.rows, "_ingest_timestamp"), expected)
    assert all(row["_ingest_timestamp"] for row in result.rows)


@parametrize_job_results("bronze_compaction")
def test_compaction_keeps_all_rows_in_fewer_files(result):
    expected = fetch_sql_rows(
        "SELECT make_timestamp(epoch_us(_ingest_timestamp))::DATE AS ingest_date, "
        "count(*) AS row_count, count(DISTINCT _row_id) AS distinct_row_ids, "
        "count(DISTINCT _source_file) AS source_files FROM landed_observations GROUP BY 1",
        result.data_dir,
    )
    assert_same_rows(
        _drop_columns(result.rows, "files_before", "files_after"), expected
    )
    assert all(row["files_before"] > row["files_after"] == 1 for row in result.rows)


@parametrize_job_results("restart_with_run_log")
def test_resumed_run_logs_each_table_once_in_order(result):
    layers = [[row for row in result.rows if row["layer"] == layer] for layer in LAYERS]
    attempts = [[row["attempt"] for row in layer] for layer in layers]
    assert attempts == [[1, 1, 1], [1, 1, 1], [2, 2], [2, 2]]
    assert len({row["run_id"] for row in result.rows}) == 1
    assert all(row["start_time"] <= row["end_time"] for row in result.rows)
    for upstream, downstream in pairwise(layers):
        assert max(row["end_time"] for row in upstream) <= min(
            row["start_time"] for row in downstream
        )

    counts, unfiltered_counts = (
        {(row["layer"], row["table_name"]): row["row_count"] for row in rows}
        for rows in (result.rows, _fetch_spec_rows("end_to_end_run", result))
    )
    for table in ("patients", "observations"):
        valid_count = (
            unfiltered_counts["silver", table] - unfiltered_counts["quality", table]
        )
        assert counts["bronze", table] == unfiltered_counts["bronze", table]
        assert counts["silver", table] == counts["quality", table] == valid_count
    mart_rows = _fetch_spec_rows("end_to_end_quarantine_run", result)
    assert counts["gold", "encounter_summary"] == len(mart_rows)


@parametrize_job_results("identifier_encryption", "encryption_key_rotation")
def test_identifier_encryption_round_trips(result):
    cipher_cols = {
        "name_cipher": "name",
        "identifier_cipher": "identifier",
        "birth_date_cipher": "birthDate",
    }
    expected_sql = (
        "SELECT DISTINCT _row_id, id, name, identifier, birthDate FROM landed_patients"
    )
    if result.name == "encryption_key_rotation":
        expected_sql = (
            f"SELECT *, 2 AS key_version, 0 AS old_key_opens FROM ({expected_sql})"
        )
    assert_same_rows(
        _drop_columns(result.rows, *cipher_cols),
        fetch_sql_rows(expected_sql, result.data_dir),
    )
    for cipher_col, plaintext_col in cipher_cols.items():
        assert all(
            (row[cipher_col] is None) == (row[plaintext_col] is None)
            for row in result.rows
        )
        ciphertexts = [row[cipher_col] for row in result.rows if row[cipher_col]]
        assert len(set(ciphertexts)) == len(ciphertexts)


@parametrize_job_results("raw_line_identifier_protection")
def test_protected_lines_are_valid_json_with_encrypted_identifiers(result):
    lines = _fetch_spec_rows("delivered_lines", result)
    assert len(result.rows) == len(lines)
    assert sum(row["_malformed"] for row in result.rows) == sum(
        not x["document"] for x in lines
    )
    for row in result.rows:
        document = json.loads(row["_raw"])
        fields = {"name": document} if row["_malformed"] else document
        for name in {"name", "identifier", "birthDate", "address", "telecom"} & set(
            fields
        ):
            assert fields[name].startswith("aes-gcm:")


@parametrize_job_results("approx_distinct_patients", feeds=MODEL_FEEDS)
def test_approx_patient_counts_are_within_tolerance_at_every_level(result):
    patients_by_group = defaultdict(list)
    for row in _fetch_spec_rows("silver_encounters", result):
        if row["patient_id"] and row["facility_id"] and row["admit_ts"]:
            facility = row["facility_id"]
            month = f"{row['admit_ts']:%Y-%m}"
            patients_by_group["facility_month", facility, month].append(
                row["patient_id"]
            )
            patients_by_group["facility", facility, None].append(row["patient_id"])
            patients_by_group["month", None, month].append(row["patient_id"])
            patients_by_group["all", None, None].append(row["patient_id"])
    assert len(result.rows) == len(patients_by_group)
    for row in result.rows:
        patient_ids = patients_by_group.pop(
            (row["level"], row["facility_id"], row["year_month"])
        )
        assert row["encounter_count"] == len(patient_ids)
        assert row["patient_estimate"] == pytest.approx(
            len(set(patient_ids)), rel=0.05, abs=3
        )


@parametrize_job_results("approx_frequent_keys", feeds=MODEL_FEEDS)
def test_finds_all_frequent_keys_with_counts_within_tolerance(result):
    rows = _fetch_spec_rows("flat_observations", result)
    for column in ("patient_id", "loinc_code"):
        counts = Counter(row[column] for row in rows if row[column] is not None)
        total = counts.total()
        estimates = {
            row["key_value"]: row for row in result.rows if row["column_name"] == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * total
        } <= set(estimates)
        for value, row in estimates.items():
            assert row["total_rows"] == total
            assert counts[value] >= 0.005 * total
            assert abs(row["estimated_rows"] - counts[value]) <= 0.005 * total


@parametrize_job_results("approx_stay_percentiles", feeds=MODEL_FEEDS)
def test_length_of_stay_percentiles_are_within_rank_tolerance(result):
    rows_with_los = [
        r
        for r in _fetch_spec_rows("flagged_encounters", result)
        if r["los_hours"] is not None
    ]
    stays = [row for row in rows_with_los if row["los_hours"] >= 0]
    groups = _sorted_groups(stays, "los_hours", "facility_id", "class_code")
    assert len(result.rows) == len(groups)
    for row in result.rows:
        los_hours = groups.pop((row["facility_id"], row["class_code"]))
        assert row["stay_count"] == len(los_hours)
        for percentile in (50, 90, 99):
            _assert_near_rank(row[f"p{percentile}_hours"], los_hours, percentile / 100)


@parametrize_job_results("approx_value_outliers", feeds=MODEL_FEEDS)
def test_outlier_counts_match_returned_iqr_fences(result):
    columns = ("value_numeric", "loinc_code", "value_unit")
    rows = _fetch_spec_rows("silver_observations", result)
    groups = _sorted_groups(
        [r for r in rows if None not in map(r.get, columns)], *columns
    )
    assert len(result.rows) == len(groups)
    for row in result.rows:
        values = groups.pop((row["loinc_code"], row["value_unit"]))
        q1 = row["lower_quartile"]
        q3 = row["upper_quartile"]
        _assert_near_rank(q1, values, 0.25)
        _assert_near_rank(q3, values, 0.75)
        low, high = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
        assert (row["value_count"], row["low_fence"], row["high_fence"]) == (
            len(values),
            low,
            high,
        )
        assert row["outlier_count"] == sum(not low <= value <= high for value in values)


@parametrize_job_results("readmission_risk_model", feeds=MODEL_FEEDS)
def test_readmission_model_outperforms_base_rate(result):
    stays = _fetch_spec_rows("index_stays", result)
    train_labels = [
        s["readmitted"] for s in stays if s["discharge_ts"] < datetime(2024, 6, 1)
    ]
    holdout_stays = [s for s in stays if s["discharge_ts"] >= datetime(2024, 7, 1)]
    passthrough_cols = ("encounter_id", "patient_id", "readmitted")
    expected = [
        {name: stay[name] for name in passthrough_cols} for stay in holdout_stays
    ]
    assert_same_rows(_drop_columns(result.rows, "risk"), expected)
    assert all(0 <= row["risk"] <= 1 for row in result.rows)
    if len(train_labels) >= 2_000:
        risks = _sorted_groups(result.rows, "risk", "readmitted")
        pos_scores = np.array(risks[True,])
        neg_scores = np.array(risks[False,])
        base_rate = fmean(train_labels)
        assert (pos_scores[:, None] > neg_scores).mean() >= 0.62
        baseline_log_likelihood = len(pos_scores) * math.log(base_rate) + len(
            neg_scores
        ) * math.log(1 - base_rate)
        assert (
            np.log(pos_scores).sum() + np.log(1 - neg_scores).sum()
            > baseline_log_likelihood
        )


@parametrize_job_results("length_of_stay_model", feeds=MODEL_FEEDS)
def test_length_of_stay_model_outperforms_median_baseline(result):
    stays = _fetch_spec_rows("inpatient_stays", result)
    cutoff = datetime(2024, 7, 1)
    train_labels = [
        stay["los_hours"] for stay in stays if stay["discharge_ts"] < cutoff
    ]
    holdout_stays = [stay for stay in stays if stay["admit_ts"] >= cutoff]
    expected = [
        {name: stay[name] for name in ("encounter_id", "los_hours")}
        for stay in holdout_stays
    ]
    assert_same_rows(_drop_columns(result.rows, "predicted_hours"), expected)
    assert all(0 <= row["predicted_hours"] < math.inf for row in result.rows)
    if len(train_labels) >= 500:
        train_median = median(train_labels)
        error = median(
            abs(row["predicted_hours"] - row["los_hours"]) for row in result.rows
        )
        assert error <= 0.8 * median(
            abs(train_median - row["los_hours"]) for row in result.rows
        )


@parametrize_job_results("patient_segments", feeds=MODEL_FEEDS)
def test_segments_have_low_within_cluster_variance(result):
    codes = dict(
        systolic="V101-1", diastolic="V102-9", pulse="V103-7", weight_index="V109-4"
    )
    means_sql = ", ".join(
        f"avg(standard_value) FILTER (loinc_code = '{code}') {name}"
        for name, code in codes.items()
    )
    expected = fetch_sql_rows(
        f"FROM (SELECT patient_id, {means_sql} FROM ({spec_sql('standard_readings')}) "
        f"JOIN ({spec_sql('silver_patients')}) USING (patient_id) GROUP BY 1) "
        "WHERE COLUMNS(*) IS NOT NULL",
        result.data_dir,
    )
    assert_same_rows(_drop_columns(result.rows, "segment"), expected)
    segments = np.array([row["segment"] for row in result.rows])
    assert set(segments) <= set(range(5))
    if len(expected) >= 200:
        points = np.array([[row[name] for name in codes] for row in result.rows])
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        assert set(segments) == set(range(5))
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(5)]
        )
        nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert (nearest == segments).mean() >= 0.95
        assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (points**2).sum()


@parametrize_job_results("encounter_volume_forecast", feeds=("sample", *MODEL_FEEDS))
def test_forecast_is_no_worse_than_seasonal_naive_baseline(result):
    origin, counts = date(2024, 10, 1), Counter()
    for row in _fetch_spec_rows("silver_encounters", result):
        if row["facility_id"] and row["class_code"] and row["admit_ts"]:
            counts[row["facility_id"], row["class_code"], row["admit_ts"].date()] += 1
    history = {
        key: count
        for key, count in counts.items()
        if date(2023, 1, 1) <= key[2] < origin
    }
    expected_keys = {
        (*key[:2], origin + timedelta(day)) for key in history for day in range(28)
    }
    keys = [
        (row["facility_id"], row["class_code"], row["forecast_date"])
        for row in result.rows
    ]
    assert sorted(keys) == sorted(expected_keys)
    forecast_sse = baseline_sse = 0
    for (*series_key, day), row in zip(keys, result.rows):
        assert row["actual_count"] == counts[*series_key, day]
        assert 0 <= row["forecast_count"] < math.inf
        baseline_day = origin + timedelta((day - origin).days % 7 - 7)
        forecast_sse += (row["forecast_count"] - row["actual_count"]) ** 2
        baseline_sse += (counts[*series_key, baseline_day] - row["actual_count"]) ** 2
    if sum(history.values()) >= 3_000:
        assert forecast_sse <= baseline_sse


@parametrize_job_results("probable_duplicate_patients", feeds=MODEL_FEEDS)
def test_duplicates_are_found_among_held_out_patients(result):
    records = _fetch_spec_rows("patient_identity_clusters", result)
    clusters = _sorted_groups(records, "patient_id", "person_id")
    held_out = [
        ids
        for (person_id,), ids in clusters.items()
        if sha256(person_id.encode()).hexdigest() >= "8"
    ]
    true_pairs = {pair for ids in held_out for pair in combinations(ids, 2)}
    predicted_pairs = {
        (row["patient_id_a"], row["patient_id_b"]): row for row in result.rows
    }
    assert len(predicted_pairs) == len(result.rows)
    assert set().union(*predicted_pairs) <= set().union(*held_out)
    for (a, b), row in predicted_pairs.items():
        assert a < b and 0.5 <= row["score"] <= 1
        assert row["is_true_pair"] == ((a, b) in true_pairs)
    if len(true_pairs) >= 300:
        assert len(true_pairs & set(predicted_pairs)) >= 0.7 * max(
            len(true_pairs), len(predicted_pairs)
        )

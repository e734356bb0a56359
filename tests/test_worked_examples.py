"""Boundary-case tests for job definitions, with hand-computed expected results."""

import logging
import math
import re
from datetime import date, datetime

import pytest

from carestrata.catalog import get_queries
from carestrata.session import run_concurrently
from carestrata.sources.schemas import RESOURCES
from tests.compare import collect_sorted_values
from tests.records import encounter, observation, patient, utc, write_feed

at = datetime.fromisoformat


@pytest.fixture
def job(spark, tmp_path):
    """Return a function that runs a named job on the given records."""

    def run_job(name: str, *records: dict):
        by_resource = {
            r: [x for x in records if x["resourceType"] == r.label] for r in RESOURCES
        }
        return get_queries()[name](spark, write_feed(tmp_path, by_resource, []))

    return run_job


def _with_ingest_timestamp(ingest_date: str, record: dict) -> dict:
    return record | {"_ingest_timestamp": utc(ingest_date)}


def _make_blood_pressure_observations(
    id_prefix: str, patient_id: str, taken_at: str, systolic, diastolic
) -> list[dict]:
    values = {"V101-1": systolic, "V102-9": diastolic}
    return [
        observation(id_prefix + c, patient_id, taken_at, v, c, "mmHg")
        for c, v in values.items()
        if v
    ]


def test_adjacent_and_nested_stays_merge_into_one_episode(job):
    episodes_df = job(
        "care_episodes",
        encounter("long", "p1", "2024-01-01", "2024-01-10", kind="AMB"),
        encounter("nested", "p1", "2024-01-02", "2024-01-03", facility="south"),
        encounter("touching", "p1", "2024-01-10", "2024-01-11", kind="AMB"),
        encounter("apart", "p1", "2024-01-11T00:00:01", "2024-01-12", kind="AMB"),
        encounter("open", "p1", "2024-01-01", None),
        encounter("cancelled", "p1", "2024-01-01", "2024-02-01", status="cancelled"),
    )
    assert collect_sorted_values(episodes_df, "*") == [
        ("p1", 1, at("2024-01-01"), at("2024-01-11"), 3, 2, True),
        ("p1", 2, at("2024-01-11T00:00:01"), at("2024-01-12"), 1, 1, False),
    ]


def test_census_counts_inpatients_at_midnight(job):
    census_df = job(
        "daily_inpatient_census",
        encounter("since-before", "p1", "2022-06-01", "2024-12-30T00:00Z"),
        encounter("same-day", "p2", "2024-12-29T08:00Z", "2024-12-29T23:59Z"),
        encounter("open", "p3", "2024-12-30T23:30-05:00", None, status="in-progress"),
        encounter("never-closed", "p4", "2024-12-01", None),
    )
    assert census_df.count() == 731
    assert collect_sorted_values(
        census_df.where("census_date >= '2024-12-29'").drop("facility_id"), "*"
    ) == [
        (date(2024, 12, 29), 1, 1, 1),
        (date(2024, 12, 30), 0, 1, 0),
        (date(2024, 12, 31), 1, 0, 1),
    ]


def test_patient_history_ignores_redeliveries_but_tracks_reverted_values(job):
    updates = [
        (1, "Quill"),
        (2, "Quill"),
        (3, "Typo"),
        (3, None),
        (4, "null"),
        (5, "Quill"),
    ]
    versions = (
        _with_ingest_timestamp(f"2024-0{month}-01", patient("p1", last=name))
        for month, name in updates
    )
    columns = "version_no", "last_name", "valid_from", "valid_to", "is_current"
    assert collect_sorted_values(job("patient_history", *versions), *columns) == [
        (1, "Quill", at("2024-01-01"), at("2024-03-01"), False),
        (2, None, at("2024-03-01"), at("2024-05-01"), False),
        (3, "Quill", at("2024-05-01"), None, True),
    ]


def test_readmission_is_flagged_within_720_hours_of_any_prior_discharge(job):
    flags_df = job(
        "readmission_any_prior",
        encounter("a", "p1", "2024-01-01", "2024-01-02"),
        encounter("b-same-start", "p1", "2024-01-01", "2024-01-01"),
        encounter("c-touching", "p1", "2024-01-02", None),
        encounter("d-720-hours", "p1", "2024-02-01", "2024-12-01"),
        encounter("e-too-late", "p1", "2024-02-01T00:30", None),
    )
    assert collect_sorted_values(
        flags_df, "encounter_id", "gap_hours", "is_readmission"
    ) == [
        ("a", None, False),
        ("b-same-start", None, False),
        ("c-touching", 0.0, True),
        ("d-720-hours", 720.0, True),
        ("e-too-late", 720.5, False),
    ]


def test_expected_readmissions_are_age_adjusted(job):
    rates_df = job(
        "risk_adjusted_readmission",
        *(patient(patient_id, born="1940") for patient_id in ("p1", "p2")),
        encounter("returns", "p1", "2024-01-01", "2024-01-02"),
        encounter("return", "p1", "2024-02-01", "2024-02-02", facility="south"),
        encounter("moved", "p2", "2024-01-01", "2024-01-02", facility="south"),
        encounter("transfer", "p2", "2024-01-02", "2024-01-03", facility="south"),
        encounter("age-unknown", "p3", "2024-01-01", "2024-01-02", facility="east"),
        encounter("too-recent", "p2", "2024-12-01", "2024-12-02"),
    )
    assert collect_sorted_values(rates_df, "*") == [
        ("east", 1, 0, 0.0, None),
        ("north", 1, 1, 0.25, 4.0),
        ("south", 3, 0, 0.75, 0.0),
    ]


def test_discharge_features_do_not_leak_post_discharge_data(job):
    mart_df = job(
        "discharge_feature_mart",
        patient("p1", born="1980-03-01"),
        encounter("8760-hours", "p1", "2023-03-01", None, status="cancelled"),
        encounter("too-old", "p1", "2023-02-28T23:59:59", None),
        encounter("visit", "p1", "2024-01-01", None, kind="AMB"),
        encounter("same-start", "p1", "2024-02-29", None, kind="AMB"),
        encounter("stay", "p1", "2024-02-29", "2024-03-02"),
        observation("a", "p1", "2024-03-02", 60.0),
        observation("b", "p1", "2024-03-02", 61.0),
        observation("c", "p1", "2024-03-02T00:00:01", 62.0),
    )
    features_df = mart_df.drop("patient_id", "facility_id", "type_code", "discharge_ts")
    assert collect_sorted_values(features_df, "*") == [
        ("stay", 48.0, "female", 43, 2, 1, 61.0, None, False)
    ]


def test_blood_pressure_control_uses_latest_complete_pair(job):
    control_df = job(
        "blood_pressure_control",
        *map(patient, ("p1", "p2", "p3", "p4")),
        *_make_blood_pressure_observations("a", "p1", "2024-05-01", 139.0, 89.0),
        *_make_blood_pressure_observations("unpaired", "p1", "2024-06-01", 200.0, None),
        *_make_blood_pressure_observations("b", "p2", "2024-01-01", 120.0, 80.0),
        *_make_blood_pressure_observations("limit", "p2", "2024-05-01", 140.0, 80.0),
        *_make_blood_pressure_observations("high", "p3", "2024-05-01", 150.0, 85.0),
        *_make_blood_pressure_observations("again", "p3", "2024-05-01", 130.0, 95.0),
        *_make_blood_pressure_observations(
            "next-year", "p4", "2024-12-31T23:00-05:00", 120.0, 80.0
        ),
    )
    assert collect_sorted_values(control_df, "*") == [("35-49", "QV", 4, 3, 2, 2 / 3)]


def test_drift_compares_each_month_with_baseline_deciles(job):
    samples = {
        "2023-12-31": range(1, 11),
        "2024-01-01": range(1, 11),
        "2024-02-01": [9.5] * 10,
    }
    readings = (
        observation(f"{day}-{i}", "p1", day, float(value))
        for day, values in samples.items()
        for i, value in enumerate(values)
    )
    expected_psi = 9 * (0.5 - 1.5) / 15 * math.log(0.5 / 1.5) + (
        10.5 - 1.5
    ) / 15 * math.log(10.5 / 1.5)
    drift_df = job("value_distribution_drift", *readings).drop(
        "loinc_code", "value_unit"
    )
    assert collect_sorted_values(drift_df, "*") == [
        ("2024-01", 10, 10, 0.0, False),
        ("2024-02", 10, 10, pytest.approx(expected_psi), True),
    ]


def test_time_to_readmission_counts_in_progress_and_day_400_readmissions(job):
    curve_df = job(
        "time_to_readmission",
        *(
            encounter(key, key, "2022-12-30", "2023-01-01")
            for key in ("p1", "p2", "p3")
        ),
        encounter("recent", "p4", "2024-12-01", "2024-12-12"),
        encounter("open", "p1", "2023-01-11", None, status="in-progress"),
        encounter("day-400", "p2", "2024-02-05", "2025-03-01"),
        encounter("planned", "p3", "2023-01-05", None, status="planned"),
    )
    assert sorted(collect_sorted_values(curve_df.drop("type_code"), "*")) == [
        (10, 4, 1, 0.25),
        (20, 3, 0, 0.25),
        (400, 2, 1, 0.625),
        (731, 1, 0, 0.625),
    ]


def test_early_warning_score_uses_inclusive_24_hour_lookback(job):
    scores_df = job(
        "early_warning_scores",
        observation("pulse", "p1", "2024-01-01", 130.0),
        observation("oxygen", "p1", "2024-01-02", 91.0, "V106-0", "%"),
        observation("fever", "p1", "2024-01-02T00:00:01", 38.0, "V105-2", "Cel"),
    )
    assert sorted(
        collect_sorted_values(
            scores_df, "effective_datetime", "pulse", "score", "signs_scored"
        )
    ) == [
        (at("2024-01-01"), 130.0, 2, 1),
        (at("2024-01-02"), 130.0, 5, 2),
        (at("2024-01-02T00:00:01"), None, 3, 2),
    ]


def test_readmission_is_counted_across_linked_patient_records(job):
    national_id = [{"system": "national", "value": "1"}]
    rates_df = job(
        "person_readmission_rate",
        *(patient(patient_id, identifier=national_id) for patient_id in ("p1", "p2")),
        encounter("first", "p1", "2024-01-01", "2024-01-02"),
        encounter("second", "p2", "2024-02-01", "2024-02-02", facility="south"),
    )
    assert collect_sorted_values(rates_df, "*") == [
        ("north", 1, 0, 1, 1.0),
        ("south", 1, 0, 0, 0.0),
    ]


def test_events_on_birth_date_or_at_ingest_time_are_not_misdated(job):
    misdated_df = job(
        "misdated_events",
        patient("p1", born="2020-05-17"),
        observation("on-birthday", "p1", "2020-05-17"),
        observation("unborn", "p1", "2020-05-17T00:30+01:00"),
        observation("at-landing", "p1", "2024-06-01"),
        encounter("ahead", "unknown", "2024-06-01T00:00:01", None),
        encounter("planned", "p1", "2030-01-01", None, status="planned"),
    )
    actual = collect_sorted_values(misdated_df, "resource_id", "reason")
    assert actual == [("ahead", "after_landing"), ("unborn", "before_birth")]


def test_duplicate_readings_are_detected_across_utc_offsets(job):
    duplicates_df = job(
        "repeated_readings",
        observation("b", "p1", "2024-01-01T12:00Z"),
        observation("c", "p1", "2024-01-01T13:00+01:00"),
        observation("a-withdrawn", "p1", "2024-01-01T12:00Z", status="cancelled"),
        observation("other-value", "p1", "2024-01-01T12:00Z", 71.0),
        *(observation(key, "p1", None) for key in ("undated", "undated-too")),
    )
    assert collect_sorted_values(duplicates_df, "first_observation_id", "copies") == [
        ("b", 2)
    ]


def test_final_to_preliminary_transition_is_flagged_as_regression(job):
    statuses = ["preliminary", "preliminary", "final", "preliminary", None]
    versions = (
        _with_ingest_timestamp(
            f"2024-01-{day:02d}", observation("o1", "p1", "2024", status=status)
        )
        for day, status in zip((1, 2, 4, 7, 11), statuses)
    )
    assert collect_sorted_values(job("result_status_transitions", *versions), "*") == [
        ("final", "preliminary", 1, 72.0, True),
        ("preliminary", "final", 1, 48.0, False),
        ("preliminary", None, 1, 96.0, False),
    ]


def test_excluded_reading_gets_first_matching_reason(job):
    outcomes_df = job(
        "reading_exclusions",
        observation("at-the-limit", "p1", "2024", 20.0),
        observation("below", "p1", "2024", 19.9),
        observation("withdrawn", "", None, None, status="entered-in-error"),
        observation("nobody", "", None),
        observation("undated", "p1", "soon", None),
        observation("blank", "p1", "2024", None),
        observation("unit", "p1", "2024", unit="bpm"),
    )
    reasons = (
        "no_conversion no_patient no_time no_value out_of_range used withdrawn".split()
    )
    assert collect_sorted_values(outcomes_df, "outcome", "observation_count") == [
        (name, 1) for name in reasons
    ]


def test_encounter_joins_patient_version_as_of_admission(job):
    admissions = {"a": "2023", "b": "2024-02-29T23:59:59", "c": "2024-03-01", "d": None}
    star_schema_df = job(
        "encounter_star_schema",
        _with_ingest_timestamp("2024-01-01", patient("p1")),
        _with_ingest_timestamp("2024-03-01", patient("p1", gender="other")),
        *(encounter(key, "p1", start, None) for key, start in admissions.items()),
        encounter("e", "p9", "2024", None, facility="unlisted"),
    )
    assert collect_sorted_values(
        star_schema_df, "encounter_id", "version_no", "gender", "org_name"
    ) == [
        ("a", 1, "female", "North"),
        ("b", 1, "female", "North"),
        ("c", 2, "other", "North"),
        ("d", 2, "other", "North"),
        ("e", None, None, None),
    ]


def test_master_patient_index_links_by_identifier_and_merge_and_prefers_active_records(
    job,
):
    shared_id = [{"system": "n", "value": "1"}]
    merge_target = {"reference": "Patient/p3"}
    persons_df = job(
        "master_patient_index",
        _with_ingest_timestamp(
            "2024-01-01", patient("p1", "Old", identifier=shared_id)
        ),
        _with_ingest_timestamp(
            "2024-02-01", patient("p3", None, "Reed", "1981", address=[{"state": "ZZ"}])
        ),
        patient(
            "p2",
            "Merged",
            identifier=shared_id,
            link=[{"other": merge_target, "type": "replaced-by"}],
        ),
        encounter("e1", "p2", "2024", None),
        encounter("e2", "p9", "2024", None),
    )
    assert collect_sorted_values(
        persons_df.drop("gender", "birth_date", "mrn"), "*"
    ) == [("p1", 3, "Old", "Reed", None, "ZZ", None, True, 1, 0)]


def test_jobs_log_row_counts_and_metrics(spark, test_data, caplog):
    patterns = {
        "bronze_ingest_patients": r"wrote \d+ rows to \S+/bronze-patients",
        "silver_encounters": r"silver encounters: \d+ bronze rows, .* \d+ written",
        "export_line_quarantine": r"malformed",
        "quality_observations": r"flattened observations: \d+ rows fail observation_id_unique",
        "encounter_volume_forecast": r"squared error: [\d.]+; repeating the last week: [\d.]+",
        "length_of_stay_model": r"'median_error': [\d.]+, 'baseline_median_error': [\d.]+",
        "readmission_risk_model": r"'log_loss': [\d.]+, 'baseline_log_loss': [\d.]+",
        "probable_duplicate_patients": r"probable duplicates: {'precision': .*, 'recall': ",
    }
    with caplog.at_level(logging.INFO, "carestrata"):
        run_concurrently(
            spark,
            lambda job: get_queries()[job](spark, test_data / "sf0.001"),
            patterns,
        )
    assert [
        name
        for name, pattern in patterns.items()
        if not re.search(pattern, caplog.text)
    ] == []


def test_two_weeks_of_constant_volume_give_constant_forecast(job):
    visits = (
        encounter(f"e{day}", "p1", f"2024-09-{day}", None) for day in range(17, 31)
    )
    forecast = collect_sorted_values(
        job("encounter_volume_forecast", *visits), "forecast_count"
    )
    assert [count for (count,) in forecast] == pytest.approx([1] * 28, abs=0.01)

"""Test full pipeline runs and individual layers through the CLI using NDJSON input."""

import gzip
import json
from pathlib import Path

import pytest

from carestrata.bronze.ingest import parse_lines
from carestrata.cli import main
from carestrata.plans.run_log import read_log
from carestrata.settings import ENCRYPTION_KEY
from carestrata.silver.flatten import to_silver
from carestrata.silver.upserts import merge_patients
from carestrata.sources.keyed import KeyedTable, read_table
from carestrata.sources.ndjson import read_lines
from carestrata.sources.schemas import ENCOUNTER, PATIENT
from carestrata.sources.tables import Table
from tests.compare import collect_sorted_values
from tests.records import (
    encounter,
    landed,
    observation,
    patient,
    write_feed,
    write_source,
)

PATIENTS = [patient("p1"), patient("p2", born="2010", gender="male")]
OBSERVATIONS = [
    observation("o1", "p1", "2024-01-02"),
    observation("o2", "p2", "2024-03-01"),
]
ENCOUNTERS = [
    encounter("first", "p1", "2024-01-01T00:00Z", "2024-01-03T00:00Z"),
    encounter("after-30-days", "p1", "2024-02-01T19:00-05:00", "2024-02-02T12:00Z"),
    encounter("a-second-later", "p1", "2024-03-03T12:00:01Z", None),
    encounter("visit", "p2", "2024-01-20T09:00Z", "2024-01-20T09:30Z", kind="AMB"),
]
EXPECTED_MART_ROWS = [
    ("2024-01", "AMB", 1, 0.5, 0),
    ("2024-01", "IMP", 1, 48.0, 0),
    ("2024-02", "IMP", 1, 12.0, 1),
    ("2024-03", "IMP", 1, None, 0),
]
AS_OF_ARG = "--as-of=2025-01-01"


@pytest.fixture
def source(spark, tmp_path) -> str:
    return write_source(tmp_path / "source", PATIENTS, OBSERVATIONS, ENCOUNTERS)


@pytest.fixture
def lake(tmp_path) -> Path:
    return tmp_path / "lake"


def _read_mart(spark, lake: Path) -> list[tuple]:
    mart_df = read_table(spark, f"{lake}/gold/encounter_summary")
    return collect_sorted_values(mart_df.drop("facility_name", "readmission_rate"), "*")


def _read_demographics(spark, lake: Path) -> list[tuple]:
    return collect_sorted_values(
        read_table(spark, f"{lake}/gold/patient_demographics"), "*"
    )


def test_layers_run_individually(spark, source, lake):
    bronze_arg = f"--bronze={lake}/bronze"
    silver_arg = f"--silver={lake}/silver"
    assert main(["bronze", f"--source={source}", bronze_arg]) == 0
    assert main(["silver", bronze_arg, silver_arg]) == 0
    assert main(["quality", silver_arg, AS_OF_ARG]) == 0
    assert main(["quality", silver_arg, "--as-of=2009-12-31"]) == 1
    assert main(["gold", silver_arg, f"--gold={lake}/gold", AS_OF_ARG]) == 0
    assert _read_mart(spark, lake) == EXPECTED_MART_ROWS
    assert _read_demographics(spark, lake) == [
        ("0-17", "male", "QV", 1),
        ("35-49", "female", "QV", 1),
    ]

    main(["export", f"--table={lake}/gold/encounter_summary", f"--output={lake}/plain"])
    assert spark.read.parquet(f"{lake}/plain/year_month=2024-01").count() == 2


def test_failed_quality_gate_blocks_gold_until_rows_are_quarantined(
    spark, tmp_path, lake
):
    patients = [*PATIENTS, patient("p3", born="1899", gender="F")]
    source = write_source(tmp_path / "source", patients, OBSERVATIONS, ENCOUNTERS)
    command = [
        "run",
        f"--source={source}",
        f"--lake={lake}",
        "--run-id=same",
        AS_OF_ARG,
    ]
    assert main(command) == 1
    assert not (lake / "gold").exists()

    assert main([*command, "--quarantine"]) == 0
    assert read_table(spark, f"{lake}/bronze/patients").count() == 3
    assert _read_mart(spark, lake) == EXPECTED_MART_ROWS
    quarantined_df = read_table(spark, f"{lake}/quarantine/patients")
    failed_checks = ["gender_allowed", "birth_date_from_1900"]
    assert collect_sorted_values(quarantined_df, "patient_id", "failed_checks") == [
        ("p3", failed_checks)
    ]


def test_run_resumes_from_uncommitted_table(
    spark, source, lake, stop_before_publishing
):
    command = [
        "run",
        f"--source={source}",
        f"--lake={lake}",
        "--run-id=monday",
        AS_OF_ARG,
    ]
    with stop_before_publishing("silver/encounters"):
        main(command)
    assert main(command) == 0
    assert _read_mart(spark, lake) == EXPECTED_MART_ROWS
    log_df = read_log(spark, f"{lake}/run_log").where("layer IN ('bronze', 'silver')")
    assert collect_sorted_values(
        log_df.where("attempt = 2"), "layer", "table_name"
    ) == [("silver", "encounters")]
    for layer, table_name in collect_sorted_values(log_df, "layer", "table_name"):
        assert Table(spark, f"{lake}/{layer}/{table_name}").version().number == 1


def test_incremental_update_ingests_only_new_data(
    spark, tmp_path, lake, stop_before_publishing
):
    command = ["update", f"--source={tmp_path}/source", f"--lake={lake}", AS_OF_ARG]
    write_source(
        tmp_path / "source" / "delivered_at=1", PATIENTS, OBSERVATIONS, ENCOUNTERS
    )
    (tmp_path / "source" / "Condition.ndjson").write_text("{}")
    main(command)
    assert collect_sorted_values(
        read_table(spark, f"{lake}/bronze/other_lines"), "_raw"
    ) == [("{}",)]
    mart = Table(spark, f"{lake}/gold/encounter_summary")
    march_files = mart.read(partitions=["2024-03"]).inputFiles()

    negative_duration_encounter = encounter("first", "p1", "2024-01-03", "2024-01-01")
    corrections = [patient("p2", gender="M")], [], [negative_duration_encounter]
    write_source(tmp_path / "source" / "delivered_at=2", *corrections)
    with stop_before_publishing("gold/encounter_summary"):
        main(command)
    main(command)
    assert _read_mart(spark, lake) == [
        EXPECTED_MART_ROWS[0],
        ("2024-02", "IMP", 1, 12.0, 0),
        EXPECTED_MART_ROWS[3],
    ]
    assert mart.read(partitions=["2024-03"]).inputFiles() == march_files
    assert _read_demographics(spark, lake) == [("35-49", "female", "QV", 1)]
    assert read_table(spark, f"{lake}/bronze/encounters").count() == len(ENCOUNTERS) + 1


def test_missing_source_fails_before_any_write(spark, tmp_path, lake):
    (tmp_path / "patients.ndjson").write_text("{}\n")
    with pytest.raises(FileNotFoundError, match="no Observation files"):
        main(["bronze", f"--source={tmp_path}", f"--bronze={lake}"])
    assert not lake.exists()


def test_append_deduplicates_redelivered_lines_including_compressed_files(
    spark, source, lake
):
    lines = [json.dumps(PATIENTS[0]), json.dumps(PATIENTS[0], separators=(",", ":"))]
    Path(source, "Patient.2.ndjson.gz").write_bytes(
        gzip.compress("\r\n".join(lines).encode())
    )
    for _ in range(2):
        main(["append-lines", f"--source={source}", f"--table={lake}"])
    stored_df = read_table(spark, str(lake)).where("resource_type = 'Patient'")
    counts_by_file = dict(
        collect_sorted_values(stored_df.groupBy("source_file").count(), "*")
    )
    assert counts_by_file == {"Patient.2.ndjson.gz": 2, "patients.ndjson": 1}


def test_batches_are_upserted_into_stored_tables(spark, source, tmp_path, lake):
    updated_observations = [
        observation("o1", "p1", "2024-02-02"),
        observation("o2", "p2", "2024-03-01", status="entered-in-error"),
    ]
    update_source = write_source(
        tmp_path / "later", [patient("p2"), patient("p3")], updated_observations
    )
    main(["merge-patients", f"--source={source}", f"--table={lake}/patients"])
    for source_path in (source, update_source):
        main(
            ["merge-observations", f"--source={source_path}", f"--table={lake}/results"]
        )
    updates_df = to_silver(
        parse_lines(read_lines(spark, update_source, PATIENT), PATIENT), PATIENT
    )
    merged_df = merge_patients(KeyedTable(spark, f"{lake}/patients"), updates_df)
    actions = dict(collect_sorted_values(merged_df, "patient_id", "action"))
    assert actions == {"p1": "unchanged", "p2": "updated", "p3": "inserted"}
    observations_df = read_table(spark, f"{lake}/results")
    assert collect_sorted_values(observations_df, "observation_id", "year_month") == [
        ("o1", "2024-02")
    ]


def test_protected_lines_can_be_replayed(spark, source, lake, monkeypatch):
    protect_command = [
        "protect-lines",
        f"--source={source}",
        f"--table={lake}/protected",
    ]
    with pytest.raises(SystemExit, match=ENCRYPTION_KEY):
        main(protect_command)
    # Dummy encryption key for testing only.
    monkeypatch.setattr("carestrata.cli._key", lambda _: b"k" * 16)
    main(protect_command)
    main(["stream", "protected-bronze", f"--inbox={source}", f"--store={lake}"])
    source_lines = collect_sorted_values(read_lines(spark, source, PATIENT), "*")
    for table_path in (f"{lake}/protected", f"{lake}/lines"):
        assert (
            read_table(spark, table_path).where("contains(_raw, 'Elm Row')").isEmpty()
        )
        main(
            ["restore-lines", f"--table={table_path}", f"--output={table_path}-replay"]
        )
        assert (
            collect_sorted_values(
                read_lines(spark, f"{table_path}-replay", PATIENT), "*"
            )
            == source_lines
        )


def test_erasure_is_incomplete_while_directories_from_other_runs_remain(
    spark, source, tmp_path, lake, monkeypatch
):
    # Dummy encryption key for testing only.
    monkeypatch.setattr("carestrata.cli._key", lambda _: b"k" * 16)
    main(["bronze", f"--source={source}", f"--bronze={lake}/bronze", "--protect"])
    main(["silver", f"--bronze={lake}/bronze", f"--silver={lake}/silver", "--protect"])
    (orphan_dir := lake / "silver/patients/data/of-an-earlier-run").mkdir()
    request_df = spark.sql("SELECT 1 request_id, 'p2' patient_id, now() requested_at")
    request_df.write.parquet(f"{tmp_path}/requests")
    with pytest.raises(SystemExit, match=orphan_dir.name):
        main(
            ["erase", f"--lake={lake}", f"--requests={tmp_path}/requests", "--protect"]
        )
    assert orphan_dir.exists()
    assert collect_sorted_values(
        read_table(spark, f"{lake}/silver/patients"), "patient_id"
    ) == [("p1",)]


def test_append_typed_is_idempotent_with_out_of_order_batches(spark, tmp_path, lake):
    source = write_source(tmp_path / "source", [patient("p1", active=True)])
    for batch_id in (8, 7, 7, 8):
        path_args = [f"--source={source}", f"--table={lake}"]
        main(["append-typed", "patients", *path_args, f"--batch-id={batch_id}"])
    stored_df = read_table(spark, str(lake))
    assert collect_sorted_values(stored_df, "_batch_id", "id", "active") == [
        (7, "p1", "true"),
        (8, "p1", "true"),
    ]


def test_refresh_drops_empty_month_partition_and_is_idempotent(spark, tmp_path, lake):
    moved_encounter = encounter(
        "after-30-days", "p2", "2024-03-01T00:00Z", "2024-03-01T06:00Z"
    )
    increments = [
        ("2024-04-01", ENCOUNTERS),
        ("2024-05-01", [moved_encounter]),
        ("2024-05-01", [moved_encounter]),
    ]
    for index, (ingest_date, records) in enumerate(increments):
        landed(spark, ENCOUNTER, *records, at=ingest_date).write.parquet(
            f"{tmp_path}/{index}"
        )
        main(
            [
                "refresh-summary",
                f"--increment={tmp_path}/{index}",
                f"--store={lake}/gold",
            ]
        )
        refreshed_rows = [*EXPECTED_MART_ROWS[:2], ("2024-03", "IMP", 2, 6.0, 0)]
        assert _read_mart(spark, lake) == (
            refreshed_rows if index else EXPECTED_MART_ROWS
        )


def test_named_jobs_read_stored_silver_only_with_silver_option(spark, tmp_path, lake):
    data_dir = write_feed(tmp_path, {PATIENT: PATIENTS[:1], ENCOUNTER: ENCOUNTERS}, [])
    main(["silver", f"--bronze={data_dir}", f"--silver={data_dir}/silver"])
    write_feed(tmp_path, {PATIENT: PATIENTS, ENCOUNTER: ENCOUNTERS}, [])
    for options, expected_orphans in (
        ([], []),
        ([f"--silver={data_dir}/silver"], [("visit",)]),
    ):
        main(
            [
                "query",
                "orphan_records",
                f"--data={data_dir}",
                f"--output={lake}",
                *options,
            ]
        )
        assert (
            collect_sorted_values(read_table(spark, str(lake)), "resource_id")
            == expected_orphans
        )


def test_named_job_accepts_as_of_parameter(spark, test_data, lake):
    command = [
        "query",
        "patients_as_of",
        f"--data={test_data}/sf0.001",
        f"--output={lake}",
    ]
    main([*command, "--set", "as_of=2030-01-01"])
    assert set(collect_sorted_values(read_table(spark, str(lake)), "superseded")) == {
        (False,)
    }
    main([*command, "--set", "as_of=2000-01-01"])
    assert read_table(spark, str(lake)).isEmpty()

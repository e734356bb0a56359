"""Tests for data lake operations and maintenance. The encryption keys are dummy values."""

import logging
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from carestrata.catalog import get_queries
from carestrata.cli import main
from carestrata.lake import Lake
from carestrata.plans.end_to_end import LakeRun
from carestrata.plans.incremental import DailyRun
from carestrata.plans.rollback import roll_back
from carestrata.plans.run_log import read_log
from carestrata.privacy.erasure import erase
from carestrata.privacy.secrets import MissingSecret
from carestrata.quality.production import Gate
from carestrata.session import run_concurrently, create_small_dataframe
from carestrata.settings import AS_OF
from carestrata.sources.keyed import read_table
from carestrata.sources.schemas import ENCOUNTER, INPUT_SCHEMAS, PATIENT, RESOURCES
from tests.compare import collect_sorted_values
from tests.records import encounter, observation, patient, utc, write_source

KEY = b"k" * 32

DAY_ONE_RECORDS = (
    [patient("p1"), patient("p2", last="Marlowe"), patient("p3", gender="F")],
    [observation("o1", "p1", "2024-01-02"), observation("o2", "p9", "2024-12-20")],
    [
        encounter("e1", "p1", "2024-01-01", "2024-01-03"),
        encounter("e2", "p1", "2024-02-01", "2024-02-02"),
        encounter("e3", "p3", "2024-06-01", "2024-06-02"),
    ],
)
DAY_TWO_RECORDS = (
    [
        patient("p1", last="Reed", active=True),
        patient("p2", born="2030"),
        patient("p3"),
        patient("p9"),
    ],
    DAY_ONE_RECORDS[1],
    [
        encounter("e1", "p1", "2024-01-01", "2023-12-01"),
        encounter("e4", "p3", "2024-09-01", None),
    ],
)


def _write_daily_batch(tmp_path: Path, day: int, records: tuple) -> str:
    micros = int(utc(f"2025-01-0{day}").timestamp()) * 1_000_000
    write_source(tmp_path / "source" / f"delivered_at={micros}", *records)
    return str(tmp_path / "source")


def _read_monthly_readmissions(spark, gold_path: str) -> list[tuple]:
    summary_df = read_table(spark, f"{gold_path}/encounter_summary")
    return collect_sorted_values(summary_df, "year_month", "readmission_count")


def _dump_lake_contents(lake: Lake) -> str:
    files = map(pq.ParquetFile, Path(lake.path).rglob("*.parquet"))
    return "".join(str(file.read().to_pydict()) for file in files)


def _build_incremental_lake(
    spark, tmp_path: Path, encryption_key: bytes | None = None
) -> Lake:
    lake = Lake(spark, str(tmp_path / "lake"), encryption_key)
    for day, records in enumerate((DAY_ONE_RECORDS, DAY_TWO_RECORDS), 1):
        DailyRun(_write_daily_batch(tmp_path, day, records), Gate(lake, AS_OF)).update()
    return lake


def test_daily_run_quarantine_quality_gate_logging_and_catalog_queries(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    command = [
        "update",
        f"--source={_write_daily_batch(tmp_path, 1, DAY_ONE_RECORDS)}",
        f"--lake={lake.path}",
    ]
    command += [f"--as-of={AS_OF}", "--check=orphan_records"]
    assert main(command) == 1
    assert _read_monthly_readmissions(spark, f"{lake.path}/gold") == []
    assert collect_sorted_values(lake.silver(PATIENT, "quarantine"), "patient_id") == [
        ("p3",)
    ]

    _write_daily_batch(tmp_path, 2, DAY_TWO_RECORDS)
    assert main(command) == 0
    assert collect_sorted_values(lake.silver(PATIENT), "patient_id") == [
        ("p1",),
        ("p3",),
        ("p9",),
    ]
    quarantined = collect_sorted_values(
        lake.silver(PATIENT, "quarantine"), "patient_id", "failed_checks"
    )
    assert quarantined == [("p2", ["birth_date_not_future"])]
    assert collect_sorted_values(
        lake.bronze(PATIENT).where("active = 'true'"), "id"
    ) == [("p1",)]
    main(["gold", f"--silver={lake.path}/silver", f"--gold={tmp_path}/rebuilt"])
    for gold_path in (f"{lake.path}/gold", f"{tmp_path}/rebuilt"):
        assert _read_monthly_readmissions(spark, gold_path) == [
            ("2024-02", 0),
            ("2024-06", 0),
            ("2024-09", 0),
        ]
    log_df = read_log(spark, f"{lake.path}/run_log")
    bronze_log_df = log_df.where("layer = 'bronze' AND table_name = 'observations'")
    assert [
        row_count
        for _, row_count in collect_sorted_values(bronze_log_df, "run_id", "row_count")
    ] == [2, 0]
    statuses = collect_sorted_values(
        log_df.where("table_name = 'orphan_records'"), "status"
    )
    assert statuses == [("failed",), ("passed",)]

    def run_query(name: str, *columns: str, **options) -> list[tuple]:
        df = get_queries()[name](spark, lake.path, **options)
        return collect_sorted_values(
            df.where("patient_id IN ('p1', 'p9')"), "patient_id", *columns
        )

    assert run_query("patient_history", "last_name") == [
        ("p1", "Quill"),
        ("p1", "Reed"),
        ("p9", "Quill"),
    ]
    assert run_query("patients_as_of", "last_name", as_of=date(2025, 1, 1)) == [
        ("p1", "Quill")
    ]
    assert run_query("patient_names", "family") == [("p1", "Reed"), ("p9", "Quill")]
    assert run_query("orphan_records") == []
    main(["patient-tables", f"--lake={lake.path}", "--snapshot-at=2025-01-01"])
    assert lake.table("patient_tables", "snapshot").read().count() == 3


def test_encrypted_lake_matches_plaintext_lake_and_requires_correct_key(
    spark, tmp_path
):
    source = _write_daily_batch(tmp_path, 1, DAY_ONE_RECORDS)
    plaintext_lake = Lake(spark, f"{tmp_path}/clear")
    encrypted_lake = Lake(spark, f"{tmp_path}/hidden", KEY)
    runs = [
        LakeRun(source, Gate(lake, AS_OF), quarantine=True)
        for lake in (plaintext_lake, encrypted_lake)
    ]
    run_concurrently(spark, LakeRun.run, runs)
    for pii in ("Marlowe", "mrn-p3", "1980-05-17", "date(1980", "Elm Row"):
        assert pii in _dump_lake_contents(
            plaintext_lake
        ) and pii not in _dump_lake_contents(encrypted_lake)

    def collect_tables(lake: Lake) -> list:
        tables = [*map(lake.bronze, RESOURCES), *map(lake.silver, RESOURCES)]
        tables.append(lake.silver(PATIENT, "quarantine"))
        tables.append(lake.table("gold", "patient_demographics").read())
        return [
            (df.dtypes, collect_sorted_values(df.drop("_ingest_timestamp"), "*"))
            for df in tables
        ]

    assert collect_tables(encrypted_lake) == collect_tables(plaintext_lake)
    with pytest.raises(MissingSecret):
        LakeRun(source, Gate(Lake(spark, encrypted_lake.path), AS_OF)).run()
    with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
        LakeRun(source, Gate(Lake(spark, encrypted_lake.path, b"x" * 32), AS_OF)).run()


def test_production_gate_blocks_only_on_selected_checks(spark, tmp_path, caplog):
    lake = Lake(spark, str(tmp_path / "lake"))
    LakeRun(
        _write_daily_batch(tmp_path, 1, DAY_ONE_RECORDS), Gate(lake, AS_OF), True
    ).run(stop_after="silver")
    command = ["production-gate", f"--lake={lake.path}", f"--as-of={AS_OF}"]
    with caplog.at_level(logging.INFO, "carestrata"):
        assert main([*command, "--check=patient_freshness"]) == 1
    assert not lake.has("gold") and "2 rows fail patient_freshness" in caplog.text
    assert main([*command, "--check=encounters"]) == 0 and lake.has("gold")
    failed_checks_df = lake.table("quality", "results").read().where("NOT passed")
    assert collect_sorted_values(failed_checks_df, "check_name", "blocking") == [
        ("orphan_records", False),
        ("patient_freshness", False),
    ]


def test_interrupted_rollback_resumes_and_allows_later_updates(
    spark, tmp_path, stop_before_publishing
):
    lake = _build_incremental_lake(spark, tmp_path)
    rollback_date = date(2025, 1, 2)
    mart = lake.table("gold", "encounter_summary")
    june_files = mart.read(["2024-06"]).inputFiles()
    with stop_before_publishing("gold/encounter_summary"):
        roll_back(lake, rollback_date, AS_OF)
    changes_df = roll_back(lake, rollback_date, AS_OF)
    assert collect_sorted_values(
        changes_df, "resource_id", "action", "changed_columns"
    ) == [
        ("e1", "restored", "discharge_ts"),
        ("e4", "removed", None),
        ("p1", "restored", "last_name"),
        ("p2", "restored", "birth_date,last_name"),
        ("p3", "restored", "gender"),
        ("p9", "removed", None),
    ]
    assert collect_sorted_values(lake.silver(PATIENT), "last_name") == [
        ("Marlowe",),
        ("Quill",),
    ]
    assert _read_monthly_readmissions(spark, f"{lake.path}/gold") == [
        ("2024-01", 0),
        ("2024-02", 1),
        ("2024-06", 0),
    ]
    assert (
        mart.read(["2024-06"]).inputFiles() == june_files
        and lake.whole_bronze(PATIENT).count() == 7
    )

    files_before_rerun = set(Path(lake.path).rglob("*"))
    main(["rollback", f"--lake={lake.path}", f"--day={rollback_date}"])
    assert set(Path(lake.path).rglob("*")) == files_before_rerun
    main(["silver", f"--bronze={lake.path}/bronze", f"--silver={tmp_path}/replayed"])
    assert read_table(spark, f"{tmp_path}/replayed/encounters").count() == 3
    source = _write_daily_batch(
        tmp_path, 3, ([], [], [encounter("e5", "p1", "2024-01-09", None)])
    )
    DailyRun(source, Gate(lake, AS_OF)).update()
    assert _read_monthly_readmissions(spark, f"{lake.path}/gold") == [
        ("2024-01", 1),
        ("2024-02", 0),
        ("2024-06", 0),
    ]


def test_interrupted_erasure_resumes_and_purges_patient_data(
    spark, tmp_path, stop_before_publishing
):
    lake = _build_incremental_lake(spark, tmp_path, KEY)
    request_rows = [(1, "p1", utc("2025-01-05")), (2, None, utc("2025-01-05"))]
    requests_df = create_small_dataframe(
        spark, request_rows, INPUT_SCHEMAS["erasure_requests"].toDDL()
    )
    assert "Patient/p1" in _dump_lake_contents(
        lake
    ) and "Marlowe" not in _dump_lake_contents(lake)
    with stop_before_publishing("silver/encounters"):
        erase(lake, requests_df, AS_OF, "january")
    assert erase(lake, requests_df, AS_OF, "january").folders_to_expire == []
    assert not any(
        erased_id in _dump_lake_contents(lake)
        for erased_id in ("'p1'", 'p1"', "'e1'", "'o1'")
    )
    assert collect_sorted_values(lake.silver(ENCOUNTER), "encounter_id") == [
        ("e3",),
        ("e4",),
    ]
    receipts_df = lake.table("erasures", "january").read().drop("requested_at")
    assert collect_sorted_values(receipts_df, "*") == [
        (1, 2, 1, 3, 1, 1, 1),
        (2, 0, 0, 0, 0, 0, 0),
    ]

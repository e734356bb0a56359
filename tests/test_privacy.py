"""Test encryption, pseudonymisation and data releases. All keys, salts and records are synthetic."""

import json
from base64 import b64encode

import pytest
from pyspark.sql.functions import col

from carestrata.cli import main
from carestrata.feed import Feed
from carestrata.privacy import encryption, pseudonyms, raw_lines, releases, secrets
from carestrata.settings import ENCRYPTION_KEY, PREVIOUS_ENCRYPTION_KEY
from carestrata.silver.flatten import to_silver
from carestrata.sources.ndjson import read_archived_lines
from carestrata.sources.schemas import ENCOUNTER, PATIENT
from carestrata.sources.tables import Table
from tests.compare import get_physical_plan, collect_rows, collect_sorted_values
from tests.records import encounter, landed, make_lines_df, patient, write_feed

KEY, OTHER_KEY = b"k" * 32, b"x" * 32
SALT = "salt-for-tests"


@pytest.fixture
def protected(spark):
    return encryption.encrypt_identifiers(landed(spark, PATIENT, patient("p1")), KEY)


def test_protected_table_has_no_plaintext_identifiers(protected):
    assert not {"name", "identifier", "birthDate"} & set(protected.columns)


def test_decryption_fails_with_wrong_key_or_row_id(protected):
    tampered_df = protected.withColumn("_row_id", col("_row_id") + 1)
    for df, key in ((protected, OTHER_KEY), (tampered_df, KEY)):
        with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
            encryption.decrypt_identifiers(df, key).collect()


def test_encryption_key_is_read_from_config_and_validated(spark):
    session = spark.newSession()
    assert secrets.get_encryption_key(session) is None
    session.conf.set(ENCRYPTION_KEY, b64encode(KEY).decode())
    assert secrets.get_encryption_key(session) == KEY
    session.conf.set(ENCRYPTION_KEY, b64encode(b"short").decode())
    with pytest.raises(ValueError, match="16, 24 or 32 bytes"):
        secrets.get_encryption_key(session)


def test_secrets_do_not_leak_into_query_plans(spark, test_data):
    feed = Feed(spark, test_data / "sf0.001")
    plans = get_physical_plan(encryption.encrypt_identifiers(feed.landed(PATIENT), KEY))
    plans += get_physical_plan(pseudonyms.pseudonymise(feed.patients, SALT))
    for secret in (KEY, SALT.encode()):
        assert secret.decode() not in plans and secret.hex() not in plans.lower()


def test_protected_lines_are_restored_byte_for_byte(spark, test_data):
    edge_cases_df = make_lines_df(
        spark,
        '{ "n\\u0061me" :\t[ {"family":"Zoë \\" }"} ] , "id":"name"}',
        '{"id":"aes-gcm:AAAA","aes-gcm:AAAA":{"NAME":null},"birthDate":19800517}',
        '"aes-gcm:AAAA"',
    )
    lines_df = read_archived_lines(Feed(spark, test_data / "sf0.001").archive).union(
        edge_cases_df
    )
    restored_df = raw_lines.restore_lines(raw_lines.protect_lines(lines_df, KEY), KEY)
    assert collect_sorted_values(restored_df, "*") == collect_sorted_values(
        lines_df, "*"
    )


def test_identifiers_are_encrypted_in_nested_and_malformed_json(spark):
    nested = {"id": "o1", "status": "final", "contained": [patient("p1")]}
    lines_df = make_lines_df(spark, nested, json.dumps(patient("p1"))[:-5])
    valid_row, malformed_row = collect_rows(raw_lines.protect_lines(lines_df, KEY))
    for plaintext in ('"Quill"', "1980-05-17", "mrn-p1", "Elm Row"):
        assert plaintext not in valid_row["_raw"] + malformed_row["_raw"]
    assert json.loads(valid_row["_raw"])["contained"][0]["gender"] == "female"


def test_fields_outside_allowlist_are_encrypted(spark):
    pii_records = [
        {"subject": {"reference": "Patient/p1", "display": "Ada Quill"}},
        {"subject": "Ada Quill"},
        {"extension": [{"url": "maiden-name", "valueString": "Ada Quill"}]},
        {"_birthDate": {"extension": [{"valueDateTime": "Ada Quill"}]}},
        {"valueString": "Ada Quill called"},
        {"status": {"by": "Ada Quill"}},
        {"code": {"coding": [{"code": "V1"}, "Ada Quill"], "text": "Ada Quill"}},
    ]
    lines_df = make_lines_df(spark, *pii_records, encounter("e1", "p1", "2024", None))
    protected_df = raw_lines.protect_lines(lines_df, KEY)
    *encrypted_rows, safe_row = collect_rows(protected_df)
    assert all(
        "Ada Quill" not in row["_raw"] and json.loads(row["_raw"])
        for row in encrypted_rows
    )
    assert (
        "Patient/p1" in encrypted_rows[0]["_raw"] and safe_row["_protected_values"] == 0
    )
    assert collect_sorted_values(
        raw_lines.restore_lines(protected_df, KEY), "*"
    ) == collect_sorted_values(lines_df, "*")


@pytest.mark.parametrize(
    "job", ["raw_line_identifier_protection", "research_encounter_extract"]
)
def test_output_is_not_written_when_secret_is_missing(spark, tmp_path, job):
    with pytest.raises(SystemExit, match="set spark.carestrata.secret"):
        main(
            [
                "query",
                job,
                f"--data={write_feed(tmp_path, {}, [])}",
                f"--output={tmp_path}/out",
            ]
        )
    assert not (tmp_path / "out").exists()


def test_key_rotation_is_atomic_and_removes_old_ciphertext(
    spark, protected, tmp_path, stop_before_publishing, monkeypatch
):
    table = Table(spark, str(tmp_path / "patients"))
    table.replace(protected)
    with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
        encryption.rotate_key(table, b"w" * 32, OTHER_KEY, 2)
    with stop_before_publishing("patients"):
        encryption.rotate_key(table, KEY, OTHER_KEY, 2)
    assert (
        encryption.decrypt_identifiers(table.read(), KEY).first().birthDate
        == "1980-05-17"
    )
    keys = {PREVIOUS_ENCRYPTION_KEY: KEY, ENCRYPTION_KEY: OTHER_KEY}
    monkeypatch.setattr(
        secrets, "key_for_job", lambda _, trial, name=ENCRYPTION_KEY: keys[name]
    )
    for _ in range(2):
        assert main(["rotate-key", f"--table={table.path}", "--key-version=2"]) == 0
    assert table.version().number == 2
    on_disk_df = spark.read.parquet(f"{table.path}/data", recursiveFileLookup=True)
    decryptable_counts = (
        encryption.count_decryptable_values(on_disk_df, key) for key in (KEY, OTHER_KEY)
    )
    assert on_disk_df.select(*decryptable_counts).collect() == [(0, 3)]


def test_research_extract_shifts_dates_and_preserves_intervals(spark):
    stays = [
        encounter("e1", "p1", "2024-01-01", "2024-01-03"),
        encounter("e2", "p1", "2024-02-01", None),
    ]
    patients_df = to_silver(landed(spark, PATIENT, patient("p1", born="1920")), PATIENT)
    encounters_df = to_silver(landed(spark, ENCOUNTER, *stays), ENCOUNTER)
    extract_df = releases.research_encounters(encounters_df, patients_df, SALT)
    first, second = collect_rows(extract_df.orderBy("admit_ts"))
    assert (first["admit_ts"].year, first["age_years"]) == (2023, releases.AGE_CAP)
    assert (second["admit_ts"] - first["discharge_ts"]).days == 29
    tokens = collect_sorted_values(
        pseudonyms.pseudonymise(patients_df, SALT), "patient_token"
    )
    assert tokens == [(first["patient_token"],)]


def test_published_counts_cover_all_patients_and_meet_min_cell_size(spark, test_data):
    patients_df = Feed(spark, test_data / "sf0.01").patients
    cells = collect_sorted_values(releases.compute_publishable_counts(patients_df), "*")
    assert sum(size for *_, size in cells) == patients_df.count()
    assert all(
        size >= releases.MIN_CELL_SIZE for *dimensions, size in cells if any(dimensions)
    )

"""Tests for source file discovery and bronze table schema evolution."""

import json

from carestrata.bronze.evolution import OTHER_FIELDS, append_delivery
from carestrata.operators.joins import union_all
from carestrata.sources.ndjson import read_lines, stream_lines
from carestrata.sources.schemas import OBSERVATION, RESOURCES
from carestrata.sources.tables import Table
from carestrata.streaming.ingest import land_lines
from tests.compare import collect_rows, collect_sorted_values
from tests.records import landed, make_lines_df, observation


def test_batch_and_streaming_reads_infer_same_resource_types(spark, tmp_path):
    expected_types = {
        "b105-Patient-000.ndjson": "Patient",
        "2025-01-06/late/observations.ndjson": "Observation",
        "inpatient_ENCOUNTERS.ndjson": "Encounter",
        "Observation/of patient 7": "Observation",
        "resource_type=Encounter/patients.ndjson": "Encounter",
        "manifest.json": None,
    }
    source = tmp_path / "patient feed"
    for path in expected_types:
        (source / path).parent.mkdir(parents=True, exist_ok=True)
        (source / path).write_text(path)
    batch_df = union_all(
        read_lines(spark, str(source), resource) for resource in RESOURCES
    )
    streamed_df = land_lines(
        stream_lines(spark, str(source)), str(tmp_path / "store")
    ).read()
    assert (
        dict(collect_sorted_values(streamed_df, "_raw", "_resource_type"))
        == expected_types
    )
    assert (
        dict(collect_sorted_values(batch_df, "_raw", "_resource_type"))
        | {"manifest.json": None}
        == expected_types
    )


def test_new_fields_become_columns_without_rewriting_existing_files(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(landed(spark, OBSERVATION, observation("old", "p1", "2024")))
    existing_files = set(table.read().inputFiles())

    first_batch_df = make_lines_df(
        spark, {"ID": "a", "Note": "", "subject": "plain", "unused": None}, "[1]"
    )
    second_batch_df = make_lines_df(
        spark, {"id": "b", "note": [{"text": "x"}], "a.b": 1}, batch_id=2
    )
    assert append_delivery(table, 1, first_batch_df) == ["note"]
    assert append_delivery(table, 2, second_batch_df) == ["a.b"]
    assert append_delivery(table, 2, second_batch_df) == []

    assert collect_sorted_values(
        table.read(), "id", "subject.reference", "note", "`a.b`"
    ) == [
        ("a", None, "", None),
        ("b", None, '[{"text":"x"}]', "1"),
        ("old", "Patient/p1", None, None),
    ]
    assert existing_files < set(table.read().inputFiles())


def test_field_names_match_columns_case_insensitively(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(landed(spark, OBSERVATION))
    case_variants = ["valueQuantity", "ValueQuantity", "VALUEQUANTITY"]
    lines_df = make_lines_df(
        spark, *({name: {"value": n}} for n, name in enumerate(case_variants))
    )
    assert append_delivery(table, 1, lines_df) == []
    assert collect_sorted_values(table.read(), "valueQuantity.value") == [
        (0.0,),
        (1.0,),
        (2.0,),
    ]


def test_arbitrary_field_names_round_trip(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(landed(spark, OBSERVATION, observation("old", "p1", "2024")))
    names = ["_table_write", "_raw", "_document", "_metadata", "it's \\ ${x}", "data"]
    invalid_name_fields = {"": 1, "x" * 300: "long"}
    append_delivery(
        table,
        1,
        make_lines_df(spark, {name: name for name in names} | invalid_name_fields),
    )
    old_row, new_row = sorted(
        collect_rows(table.read()), key=lambda row: row["id"] is None
    )
    assert [(old_row[name], new_row[name]) for name in names] == [
        (None, name) for name in names
    ]
    assert json.loads(new_row[OTHER_FIELDS]) == {"": "1", "x" * 300: "long"}

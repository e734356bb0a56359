"""Tests for column-level cleaning and parsing functions."""

from collections.abc import Iterable
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, lit

from carestrata.functions.ages import age_band, age_years
from carestrata.functions.documents import (
    has_content,
    is_object,
    parse_object,
    with_document,
)
from carestrata.functions.references import classify_reference, extract_reference_id
from carestrata.functions.text import finite, concat_non_empty, present
from carestrata.functions.times import parse_date, parse_instant, utc_date, year_month
from carestrata.session import create_small_dataframe
from carestrata.sources.schemas import OBSERVATION, PATIENT, Resource
from tests.compare import collect_rows


@pytest.fixture
def assert_maps(strained):
    """Return a helper that asserts an expression's output for each input in a non-UTC session."""

    def assert_outputs(expression, expected: dict, input_type: str = "string") -> None:
        input_df = create_small_dataframe(
            strained, [(value,) for value in expected], f"given {input_type}"
        )
        output_rows = collect_rows(
            input_df.select(expression(col("given")).alias("got"))
        )
        assert dict(zip(expected, (row["got"] for row in output_rows))) == expected

    return assert_outputs


def test_placeholders_become_null_and_other_strings_are_unchanged(assert_maps):
    missing = dict.fromkeys([None, "", "   ", "null", " NuLl  "])
    unchanged = ["nul", "nulls", "n ull", "\t", "null\n", " male ", "ｎｕｌｌ", "😀"]
    assert_maps(present, missing | {text: text for text in unchanged})


def test_concat_non_empty_skips_placeholders(assert_maps):
    expected = {
        ("a", None, " null", "b "): "a, b ",
        ("", None): None,
        (): None,
        None: None,
    }
    assert_maps(
        lambda values: concat_non_empty(values, ", "), expected, "array<string>"
    )


def test_non_finite_numbers_become_null(assert_maps):
    non_finite = dict.fromkeys([None, float("nan"), float("inf"), float("-inf")])
    assert_maps(finite, non_finite | {-1.5: -1.5, 1e308: 1e308}, "double")


def test_parse_date_pads_partial_dates_and_rejects_invalid_dates(assert_maps):
    valid = {
        "1972": date(1972, 1, 1),
        " 1972-04 ": date(1972, 4, 1),
        "2000-02-29": date(2000, 2, 29),
        "1600-01-01": date(1600, 1, 1),
        "1972-04-12T23:30:00-11:00": date(1972, 4, 12),
        "1972-04-12Tnoon": date(1972, 4, 12),
    }
    out_of_range = ["1900-02-29", "1972-13", "0000"]
    malformed = [
        "1972-4-12",
        "12/04/1972",
        "1972-04-12 x",
        "19720",
        "1972-04T10",
        "null",
        None,
    ]
    assert_maps(parse_date, valid | dict.fromkeys(out_of_range + malformed))


def test_parse_instant_uses_utc_regardless_of_session_time_zone(assert_maps):
    valid = {
        "2024": datetime(2024, 1, 1),
        "2024-03 ": datetime(2024, 3, 1),
        "2024-03-10": datetime(2024, 3, 10),
        "2024-03-10T02:30": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30Z": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:15": datetime(2024, 3, 10, 2, 30, 15),
        "2024-03-31T23:30-05:00": datetime(2024, 4, 1, 4, 30),
        " 2024-03-10T02:30:15+05:30": datetime(2024, 3, 9, 21, 0, 15),
        "2024-03-10T02:30:15.5-00:00": datetime(2024, 3, 10, 2, 30, 15, 500_000),
        "2024-03-10T02:30:15.9999999999": datetime(2024, 3, 10, 2, 30, 15, 999_999),
    }
    out_of_range = [
        "2023-02-29",
        "2024-03-10T25:00",
        "2024-03-10T10:60Z",
        "2024-03-10T10:00+25:00",
    ]
    malformed = [
        "2024-03-10 10:00:00",
        "2024-03-10T10",
        "2024-03-10Z",
        "2024-3-1",
        "T10:00",
        "now",
        "",
    ]
    assert_maps(
        parse_instant,
        valid | dict.fromkeys([*out_of_range, *malformed, "2024\n", None]),
    )


def test_date_and_year_month_are_derived_in_utc(assert_maps):
    expected_dates = {
        "2024-04-01T00:00Z": date(2024, 4, 1),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    assert_maps(lambda text: utc_date(parse_instant(text)), expected_dates)
    expected_months = {"2024-04-01T00:00Z": "2024-04", "0099-12": "0099-12", None: None}
    assert_maps(lambda text: year_month(parse_instant(text)), expected_months)


def test_only_valid_patient_references_resolve_to_patient_id(assert_maps):
    resolved = {
        "Patient/p-1.a": ["p-1.a", "relative"],
        f"Patient/{'x' * 64}": ["x" * 64, "relative"],
        "https://host/base/Patient/7": ["7", "absolute"],
        "Patient/7/_history/3": ["7", "versioned"],
        "https://host/Patient/7/_history/": ["7", "versioned"],
    }
    unresolved = [
        "Group/7",
        "patient/7",
        "RelatedPatient/7",
        "urn:uuid:7",
        "7",
        "Patient/",
    ]
    invalid_ids = [
        "Patient/7/",
        "Patient/7 ",
        "Patient/7\n",
        "Patient/é",
        f"Patient/{'x' * 65}",
    ]
    assert_maps(
        lambda ref: array(
            extract_reference_id(ref, "Patient"), classify_reference(ref, "Patient")
        ),
        resolved
        | dict.fromkeys([*unresolved, *invalid_ids], [None, "unresolved"])
        | dict.fromkeys([None, " NULL"], [None, "missing"]),
    )


def test_age_band_changes_on_birthday(assert_maps):
    expected_bands = {
        date(2025, 1, 2): "unknown",
        date(2025, 1, 1): "0-17",
        date(2007, 1, 2): "0-17",
        date(2007, 1, 1): "18-34",
        date(1990, 1, 1): "35-49",
        date(1960, 1, 2): "50-64",
        date(1600, 1, 1): "65+",
        None: "unknown",
    }
    assert_maps(
        lambda birth_date: age_band(birth_date, date(2025, 1, 1)),
        expected_bands,
        "date",
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(assert_maps):
    expected_ages = {
        date(2000, 2, 28): None,
        date(2023, 2, 28): 22,
        date(2023, 3, 1): 23,
    }
    assert_maps(
        lambda as_of: age_years(lit(date(2000, 2, 29)), as_of), expected_ages, "date"
    )


def _parse_documents(
    spark, resource: Resource, lines: Iterable[str]
) -> list[dict | None]:
    lines_df = create_small_dataframe(spark, [(line,) for line in lines], "line string")
    parsed_df = with_document(lines_df, col("line"), resource.schema)
    return [row["_document"] for row in collect_rows(parsed_df)]


def test_line_must_be_exactly_one_json_object(spark, assert_maps):
    # The malformed lines are synthetic test data.
    valid = [
        "{}",
        ' \t{"a" : [1, {}]} ',
        '{"a":1,"a":2}',
        '{"a":"],1]"}',
        '{"misfit":"x"}',
    ]
    incomplete = [
        '{"a":1',
        '{"name":[',
        '{"name":[{}',
        '{"id":"',
        '{"a":[{}',
        "{",
        '{"a":1,}',
    ]
    trailing_data = [
        '{"a":1}}',
        '{"a":1}]',
        '{"name":1}]',
        "{},{}",
        "{} x",
        '{}],"a":[{}',
        "{},{}]}",
    ]
    other_invalid = [
        "[{}]",
        "null",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\t"}',
        '{"a":"\\x"}',
        "<p>",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(
        incomplete + trailing_data + other_invalid, False
    )
    assert_maps(is_object, expected)
    assert_maps(lambda line: parse_object(line).isNotNull(), expected)
    documents = _parse_documents(spark, PATIENT, expected)
    assert {
        line: document is not None for line, document in zip(expected, documents)
    } == expected


def test_only_spaces_and_tabs_count_as_blank(assert_maps):
    assert_maps(has_content, {"": False, " \t ": False, " x": True, " ": True})


def test_type_mismatch_does_not_nullify_sibling_fields(spark):
    parsed_name = {"use": None, "family": "42", "given": None}
    expected_names = {
        '"plain"': None,
        '""': None,
        '{"family":"x"}': None,
        "[]": [],
        '[null,{"family":42}]': [None, parsed_name],
        '[7,{"given":"x","family":42},[{}]]': [None, parsed_name, None],
    }
    lines = [f'{{"id":17,"name":{name},"gender":true}}' for name in expected_names]
    actual = [
        (doc["id"], doc["name"], doc["gender"])
        for doc in _parse_documents(spark, PATIENT, lines)
    ]
    assert actual == [("17", name, "true") for name in expected_names.values()]


@pytest.mark.parametrize("subject", ["{}", '"plain"'], ids=["fitting", "misshapen"])
def test_quantity_accepts_quoted_and_unquoted_numbers(spark, subject):
    numbers = {
        "12": 12.0,
        '"1.5e2"': 150.0,
        "0.30000000000000004": 0.1 + 0.2,
        "-1E-7": -1e-7,
    }
    expected = numbers | dict.fromkeys(
        ['"high"', '""', '"7,5"', '"NaN"', "true", "[1]", "null"]
    )
    lines = [
        f'{{"subject":{subject},"valueQuantity":{{"value":{v},"unit":"%"}}}}'
        for v in expected
    ]
    quantities = [
        document["valueQuantity"]
        for document in _parse_documents(spark, OBSERVATION, lines)
    ]
    assert [quantity["value"] for quantity in quantities] == list(expected.values())
    assert {quantity["unit"] for quantity in quantities} == {"%"}


def test_type_mismatch_does_not_change_other_string_fields(spark):
    values = ["10.0", "1.50", "1e3", "-0.0", '{"b":1,"a":[2.0]}', "[1, 2.50]", '"[{}]"']
    fragments = [
        f'"id":{value},"name":[{{"family":{value},"given":[{value}]}}]'
        for value in values
    ]
    baseline_docs, mismatched_docs = (
        _parse_documents(
            spark,
            PATIENT,
            [f'{{"address":{address},{fragment}}}' for fragment in fragments],
        )
        for address in ("null", '"[{}]"')
    )
    assert baseline_docs == mismatched_docs
    assert [document["id"] for document in baseline_docs[::4]] == [
        "10.0",
        '{"b":1,"a":[2.0]}',
    ]

"""Model tests for target leakage, partitioning invariance and duplicate candidate generation."""

from datetime import date
from hashlib import md5

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from carestrata.feed import Feed
from carestrata.functions.times import timestamp_literal
from carestrata.gold.features import discharge_features
from carestrata.models import duplicates, readmission, segments, stay_length
from carestrata.session import run_concurrently, create_small_dataframe
from carestrata.settings import AS_OF
from carestrata.sources.workspace import materialise, new_work_path
from tests.compare import collect_sorted_values

CUTOFF = date(2024, 7, 1)


@pytest.fixture(scope="module")
def feed(spark, test_data) -> Feed:
    return Feed(spark, test_data / "sf0.01")


def _assert_same_outcome(train_fn, baseline_df, modified_df, *columns: str) -> None:
    spark = baseline_df.sparkSession

    def collect_predictions(df) -> list[tuple]:
        return collect_sorted_values(
            train_fn(df, new_work_path(spark, "model")), *columns
        )

    expected, actual = run_concurrently(
        spark, collect_predictions, [baseline_df, modified_df.repartition(5)]
    )
    assert expected == actual
    assert len({row[-1] for row in expected}) >= 5


def test_readmission_risk_has_no_target_leakage(feed):
    features_df = discharge_features(
        feed.patients, feed.encounters, feed.readings, AS_OF
    )
    stays_df = materialise(features_df, "stays")
    is_scored = col("discharge_ts") >= timestamp_literal(CUTOFF)
    _assert_same_outcome(
        lambda df, path: readmission.train_and_score(df, CUTOFF, path),
        stays_df,
        stays_df.withColumn("readmitted", col("readmitted") != is_scored),
        "encounter_id",
        "risk",
    )


def test_length_of_stay_prediction_has_no_target_leakage(feed):
    stays_df = materialise(
        stay_length.admissions(feed.encounters, feed.patients), "stays"
    )
    masked_los_hours = when(
        col("admit_ts") < timestamp_literal(CUTOFF), col("los_hours")
    ).otherwise(1.0)
    _assert_same_outcome(
        lambda df, path: stay_length.train_and_predict(df, CUTOFF, path),
        stays_df,
        stays_df.withColumn("los_hours", masked_los_hours),
        "encounter_id",
        "predicted_hours",
    )


def test_segments_are_independent_of_row_order(feed):
    vitals_df = materialise(
        segments.usual_vitals(feed.patients, feed.readings), "vitals"
    )
    _assert_same_outcome(
        segments.segment, vitals_df, vitals_df, "patient_id", "segment"
    )


def test_shared_placeholder_identity_produces_no_candidate_pairs(spark):
    """Of 6,000 records, a third share a placeholder identity; the rest are true duplicate pairs."""
    row_id = col("id")
    is_placeholder = row_id < 2_000
    person_id = (
        when(is_placeholder, -row_id).otherwise(floor(row_id / 2)).cast("string")
    )
    name = when(is_placeholder, "Unknown").otherwise(F.md5(person_id))
    df = spark.range(6_000).select(
        row_id.cast("string").alias("patient_id"),
        person_id.alias("person_id"),
        lit(date(1950, 1, 1)).alias("birth_date"),
        *(name.alias(column) for column in ("first_name", "last_name")),
        *(
            lit("same").alias(column)
            for column in ("gender", "city", "state", "postal_code")
        ),
    )
    profiles_df = duplicates.profiles(
        df.drop("person_id"), df.select("patient_id", "person_id")
    )
    pairs_df = duplicates.candidate_pairs(materialise(profiles_df, "profiles"))
    assert collect_sorted_values(pairs_df.groupBy("is_true_pair").count(), "*") == [
        (True, 2_000)
    ]


def test_finds_duplicate_in_large_block(spark, caplog):
    """All records share a last name, birth date and location.

    One pair differs by a single letter, and 200 records match on every compared field.
    """
    records = {f"p{n}": (f"person{n}", md5(b"%d" % n).hexdigest()) for n in range(600)}
    records |= {"anna": ("anna", "Annabel"), "twin": ("anna", "Annabell")}
    records |= {f"filler{n}": (f"filler{n}", "Unknown") for n in range(200)}
    df = create_small_dataframe(
        spark,
        [(key, *values) for key, values in records.items()],
        "patient_id string, person_id string, first_name string",
    )
    constant_columns = dict.fromkeys(
        ["last_name", "gender", "city", "state", "postal_code"], lit("same")
    )
    patients_df = df.drop("person_id").withColumns(
        constant_columns | {"birth_date": lit(CUTOFF)}
    )
    pairs_df = duplicates.candidate_pairs(
        duplicates.profiles(patients_df, df.drop("first_name"))
    )
    assert collect_sorted_values(pairs_df, "patient_id_a", "patient_id_b") == [
        ("anna", "twin")
    ]
    assert "198 records are uncompared" in caplog.text


def test_finds_single_edit_pairs_in_large_block_regardless_of_sort_order(spark):
    """The patients are synthetic and all share a last name, birth date and city."""
    records = {f"p{n}": (md5(b"%d" % n).hexdigest(), "11111") for n in range(900)}
    records |= {"anna1": ("Annabel", "11111"), "anna2": ("Ennabel", "11111")}
    records |= {"anna3": ("Annabel", "11111")}
    records |= {"cut1": ("Adelia", "11111"), "cut2": ("Delia", "11111")}
    records |= {"gap1": ("Carla", "11111"), "gap2": ("Karla", None)}
    records |= {"two1": ("Bruno", "11111"), "two2": ("Pruno", "91111")}
    records |= {"far1": ("Dieter", "11111"), "off2": ("Pieter", "22222")}
    df = create_small_dataframe(
        spark,
        [
            (key, key if key[0] == "p" else key[:-1], *values)
            for key, values in records.items()
        ],
        "patient_id string, person_id string, first_name string, postal_code string",
    )
    constant_columns = dict.fromkeys(
        ["last_name", "gender", "city", "state"], lit("same")
    )
    patients_df = df.drop("person_id").withColumns(
        constant_columns | {"birth_date": lit(CUTOFF)}
    )
    profiles_df = duplicates.profiles(patients_df, df.select("patient_id", "person_id"))
    assert collect_sorted_values(
        duplicates.candidate_pairs(profiles_df), "patient_id_a", "patient_id_b"
    ) == [
        ("anna1", "anna2"),
        ("anna1", "anna3"),
        ("anna2", "anna3"),
        ("cut1", "cut2"),
        ("gap1", "gap2"),
        ("two1", "two2"),
    ]

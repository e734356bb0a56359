"""Test that physical query plans scale to large tables."""

import re
from itertools import takewhile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds, when

from carestrata.feed import Feed
from carestrata.gold import (
    demographics,
    encounters,
    episodes,
    features,
    patients,
    vitals,
)
from carestrata.quality import integrity, outliers
from carestrata.session import configure
from carestrata.settings import AS_OF
from carestrata.sources.schemas import ENCOUNTER
from tests.compare import get_physical_plan


def _find_unknown_patient_ids(feed: Feed):
    return integrity.find_unknown_patient_ids([feed.encounters], feed.patients)


MARTS = {
    "census": lambda f: episodes.compute_daily_census(
        f.encounters, AS_OF.replace(year=2024), AS_OF
    ),
    "demographics": lambda f: encounters.summarise_by_demographics(
        f.encounters, f.patients, AS_OF
    ),
    "episodes": lambda f: episodes.episodes(f.encounters),
    "features": lambda f: features.discharge_features(
        f.patients, f.encounters, f.readings, AS_OF
    ),
    "fences": lambda f: outliers.count_iqr_outliers(f.observations),
    "orphans": lambda f: integrity.orphans(
        {ENCOUNTER: f.encounters}, _find_unknown_patient_ids(f)
    ),
    "patients": lambda f: patients.build_patient_summary(
        f.patients, f.encounters, f.observations, AS_OF
    ),
    "postal codes": lambda f: demographics.count_by_postal_code(f.patients),
    "pressure": lambda f: vitals.compute_bp_control_rates(
        f.patients, f.readings, 2024, AS_OF
    ),
}


@pytest.fixture(scope="module")
def feed(spark, test_data) -> Feed:
    """Return a feed with automatic broadcast joins disabled to simulate large tables."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return Feed(session, test_data / "sf0.001")


@pytest.mark.parametrize("name", MARTS)
def test_mart_plans_avoid_unscalable_operators(feed, name):
    unscalable_pattern = (
        "Broadcast|CartesianProduct|SinglePartition|Python|InArrow|InPandas|collect_"
    )
    assert not re.findall(unscalable_pattern, get_physical_plan(MARTS[name](feed)))


def test_versions_are_deduplicated_before_and_after_single_shuffle(feed):
    post_shuffle, pre_shuffle = get_physical_plan(feed.observations).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle and "WindowGroupLimit" in post_shuffle


def test_encounter_mart_shuffles_once_per_key_and_prunes_columns(feed):
    plan = get_physical_plan(encounters.encounter_summary(feed.encounters))
    assert re.findall(r"Exchange \w+\((\w+)", plan) == [
        "year_month",
        "patient_id",
        "encounter_id",
    ]
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert "class:struct<code:string>" in read_schema
    assert "type:" not in read_schema and "status:" not in read_schema


def test_link_observations_sends_only_encounters_to_python_workers(feed):
    linked_df = episodes.link_observations(feed.observations, feed.encounters)
    lines = get_physical_plan(linked_df).splitlines()
    ((line_index, node),) = (
        pair for pair in enumerate(lines) if re.search("Arrow|Python", pair[1])
    )
    depth = node.index("MapInArrow")
    subtree = takewhile(
        lambda line: not line[: depth + 1].strip(" :+-"), lines[line_index + 1 :]
    )
    assert set(re.findall(r"landed_\w+", "".join(subtree))) == {"landed_encounters"}


def test_hot_patient_key_triggers_adaptive_skew_join(spark, test_data):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Scale down the AQE partition size thresholds to match the test data.
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    row_id = col("id")
    stays_df = session.range(60_000, numPartitions=4).select(
        when(row_id % 3 == 0, 0).otherwise(row_id).cast("string").alias("patient_id"),
        timestamp_seconds(F.hash(row_id)).alias("admit_ts"),
    )
    deduplicated_df = Feed(session, test_data / "sf0.001").patients
    joined_df = features.with_patient_at_admission(stays_df, deduplicated_df)
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)

"""Test the generic operators against brute-force results, with and without skewed keys."""

import random
from collections import Counter
from datetime import datetime, timedelta
from statistics import median_low

import pytest
from pyspark.sql.functions import ceil, col, lit, when

from carestrata.operators.graphs import (
    ancestors,
    connected_components,
    resolve_terminal_nodes,
)
from carestrata.operators.intervals import _assign_slices, find_containing_interval
from carestrata.operators.ranks import rank_values, value_at_rank
from carestrata.operators.slices import MAX_CUTS, SLICE, Slices
from carestrata.operators.timelines import (
    Timeline,
    running_max,
    least,
    look_ahead,
    look_back,
    total,
)
from carestrata.session import create_small_dataframe
from tests.compare import get_physical_plan, collect_rows, collect_sorted_values
from tests.records import utc

KEYS = ["hot", "hot", "hot", None, None, "a", "b", "c", "d"]


@pytest.fixture(params=["spark", "strained"], ids=["whole", "sliced"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def events() -> list[tuple]:
    """Return (id, key, at, value) rows with many tied event times and some null values."""
    rng = random.Random(3)
    return [
        (n, rng.choice(KEYS), rng.randrange(20), rng.choice([None, *range(-5, 25)]))
        for n in range(300)
    ]


def _make_events_df(session, events):
    return create_small_dataframe(
        session, events, "id int, key string, at int, value int"
    )


def test_running_aggregates_cover_all_preceding_and_following_rows(session, events):
    value = col("value")
    timeline = Timeline.of(_make_events_df(session, events), ["key"], ["at", "id"])
    aggregated = timeline.before(highest=running_max(value), sum=total(value)).after(
        lowest=least(value)
    )
    rows = collect_rows(aggregated.rows)
    assert len(rows) == len(events)
    for row in rows:
        same_key = [
            ((at, n), v)
            for n, key, at, v in events
            if key == row["key"] and v is not None
        ]
        preceding = [v for sort_key, v in same_key if sort_key < (row["at"], row["id"])]
        following = [v for sort_key, v in same_key if sort_key > (row["at"], row["id"])]
        assert (row["highest"], row["sum"]) == (
            max(preceding, default=None),
            sum(preceding),
        )
        assert row["lowest"] == min(following, default=None)


@pytest.mark.parametrize(
    ("look", "counts"), [(look_back, int.__le__), (look_ahead, int.__gt__)]
)
def test_as_of_lookups_split_events_at_lookup_time(session, events, look, counts):
    lookup_times = [col("value"), col("at")]
    result_df = look(
        _make_events_df(session, events),
        "key",
        "id",
        col("at"),
        lookup_times,
        facts=total(lit(1)),
    )
    expected = [
        (
            n,
            lookup_index,
            sum(
                k == key and counts(event_time, lookup_time)
                for _, k, event_time, _ in events
            ),
        )
        for n, key, at, value in events
        for lookup_index, lookup_time in enumerate([value, at])
        if lookup_time is not None
    ]
    assert collect_sorted_values(result_df, "id", "question", "facts") == sorted(
        expected, key=repr
    )


def test_chained_running_aggregates_read_input_once(strained):
    timeline = Timeline.of(
        strained.range(200).withColumn("key", lit(0)), ["key"], ["id"]
    )
    chained = timeline.before(a=total(lit(1))).after(b=least(col("a")))
    assert (
        get_physical_plan(chained.before(c=total(col("b"))).rows).count("Range (") == 1
    )


def test_hot_key_is_split_even_with_identical_timestamps(strained):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = strained.range(300_000).withColumns({"key": key, "at": lit(0)})
    sliced_df = Slices(df, ["key"], ["at", "id"], ["id"]).assign(df)
    counts_df = sliced_df.where(col(SLICE).isNotNull()).groupBy("key", SLICE).count()
    sizes = [size for (size,) in collect_sorted_values(counts_df, "count")]
    assert sum(sizes) == 100_000
    assert len(sizes) <= MAX_CUTS + 1
    assert max(sizes) < 200


def test_point_matches_containing_interval_with_latest_start(session):
    rng = random.Random(5)

    def random_hours(low: int, high: int) -> timedelta:
        return timedelta(hours=rng.randrange(low, high))

    origin = utc("2024-01-01")
    points = [
        (rng.choice(KEYS), f"p{n}", origin + random_hours(0, 200)) for n in range(400)
    ]
    points.append(("hot", "undated", None))
    starts = [origin + random_hours(0, 200) for _ in range(120)]
    intervals = [
        (
            rng.choice(KEYS),
            f"i{n}",
            start,
            start + random_hours(-1, rng.choice([2, 6, 120])),
            f"i{n}",
        )
        for n, start in enumerate(starts)
    ]
    intervals.append(("hot", "open", origin, None, "open"))
    shared_period = origin + timedelta(hours=60), origin + timedelta(hours=90)
    intervals += [("hot", f"copy{n}", *shared_period, f"copy{n}") for n in range(60)]
    points += [("hot", f"edge{n}", shared_period[n % 2]) for n in range(30)]

    def find_expected_interval(key: str | None, at: datetime | None) -> str | None:
        closed = [
            (start, end, name)
            for k, name, start, end, _ in intervals
            if k and k == key and end
        ]
        containing = [
            (start, name) for start, end, name in closed if at and start <= at <= end
        ]
        return max(containing)[1] if containing else None

    result_df = find_containing_interval(
        create_small_dataframe(session, points, "key string, id string, at timestamp"),
        create_small_dataframe(
            session,
            intervals,
            "key string, id string, start timestamp, end timestamp, detail string",
        ),
        "key",
    )
    expected = [(name, find_expected_interval(key, at)) for key, name, at in points]
    assert collect_sorted_values(result_df, "id", "detail") == sorted(
        expected, key=repr
    )


def test_intervals_with_same_end_do_not_skew_slices(strained):
    event_cols = {"key": lit("hot"), "_at": col("id"), "_id": col("id")}
    interval_cols = {"_kind": lit(0), "_end": lit(10**12), "_interval": col("id")}
    starts_df = strained.range(3_000).withColumns(event_cols | interval_cols).drop("id")
    probes_df = (
        strained.range(3_000).withColumns(event_cols | {"_kind": lit(1)}).drop("id")
    )
    events_df, partition_cols = _assign_slices(starts_df, probes_df, "key")
    assert max(
        collect_sorted_values(events_df.groupBy(*partition_cols).count(), "count")
    ) < (20,)


def test_ranks_give_exact_medians(session, events):
    counts_df = (
        _make_events_df(session, events)
        .dropna(subset=["value"])
        .groupBy("key", "value")
        .count()
    )
    median_col = value_at_rank(ceil(col("size") / 2)).alias("median")
    medians_df = rank_values(counts_df, ["key"]).groupBy("key").agg(median_col)
    assert dict(collect_sorted_values(medians_df, "key", "median")) == {
        key: median_low(v for _, k, _, v in events if k == key and v is not None)
        for key in KEYS
    }


def test_connected_components_handles_long_chains_rings_and_stars(spark):
    nodes = random.Random(7).sample(range(10_000), 900)
    chain = nodes[:500]
    ring = nodes[500:600]
    star = nodes[600:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(ring, ring[1:] + ring),
        *((star[0], n) for n in star),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges + edges[:9], "a int, b int")
    )
    expected = [
        (n, min(group))
        for group in (chain, ring, star)
        for n in group
        if n != min(group)
    ]
    assert collect_sorted_values(components_df, "node", "root") == sorted(
        expected, key=repr
    )


def test_resolves_terminal_nodes_and_returns_null_for_cycles(spark):
    chain = [(n, n + 1) for n in range(70)]
    cyclic_edges = [
        (100, 100),
        (101, 102),
        (102, 103),
        (103, 101),
        (104, 101),
        (105, 104),
    ]
    terminals_df = resolve_terminal_nodes(
        create_small_dataframe(spark, chain + cyclic_edges, "node int, target int")
    )
    expected = [(n, 70, 70 - n) for n, _ in chain] + [
        (n, None, None) for n, _ in cyclic_edges
    ]
    assert collect_sorted_values(terminals_df, "node", "end", "hops") == sorted(
        expected, key=repr
    )


def test_ancestors_are_deduplicated_in_deep_trees_and_cycles(spark):
    edges = [*((n, n + 1) for n in range(12)), (20, 21), (21, 20), (22, 20), (30, None)]
    rows = collect_sorted_values(
        ancestors(create_small_dataframe(spark, edges, "node int, parent int")), "node"
    )
    expected = {n: 12 - n for n in range(12)} | {20: 2, 21: 2, 22: 3, 30: 1}
    assert Counter(node for (node,) in rows) == expected

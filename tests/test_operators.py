"""Tests comparing the generic operators to plain Python, with and without hot-key handling."""

import itertools
import random
import statistics
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedwarden.operators import ordered
from feedwarden.operators.aggregates import (
    AGGREGATES,
    aggregate_by_name,
    aggregate_counts,
    threshold_counts,
)
from feedwarden.operators.batches import split_into_batches
from feedwarden.operators.blocks import BlockPartitioning
from feedwarden.operators.graph import (
    connected_components,
    edges_from_shared_item_pairs,
)
from feedwarden.operators.joins import hot_key_salts, join_large, join_lookup
from feedwarden.operators.per_series import map_series, wrap_whole_series
from feedwarden.operators.ranking import with_position
from feedwarden.operators.runs import InvalidRunError, label_runs, require_valid_runs
from tests.builders import make_df
from tests.comparison import assert_rows

SERIES_SCHEMA = "key STRING, step BIGINT, value DOUBLE"


@pytest.fixture(params=["spark", "strained"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def series() -> dict[str, list[float | None]]:
    """Return series for one hot key, with runs longer than a block, and two small keys."""
    rng = random.Random(1)

    def generate_runs(num_runs: int, lengths: list[int]) -> list[float | None]:
        choices = [None, 0.0, -0.0, 1.5, 2.0, 7.25]
        return [
            v
            for _ in range(num_runs)
            for v in [rng.choice(choices)] * rng.choice(lengths)
        ]

    return {
        "hot": generate_runs(60, [1, 1, 2, 5, 30]),
        "few": generate_runs(4, [1, 2]),
        "one": [3.0],
    }


def table(session, series):
    rows = [(key, *row) for key, values in series.items() for row in enumerate(values)]
    return make_df(session, SERIES_SCHEMA, random.Random(2).sample(rows, len(rows)))


def test_only_hot_keys_are_split_into_balanced_blocks(spark):
    key = F.when(F.col("id") < 200_000, -1).otherwise(F.floor(F.col("id") / 100))
    df = spark.range(600_000).select(key.alias("key"), F.lit(0).alias("instant"), "id")
    blocks = BlockPartitioning.plan(df, ["key"], ["instant", "id"])
    block_sizes = blocks.assign(df).groupBy(*blocks.partitioning).count()
    assert block_sizes.where("key >= 0").count() == 4000
    assert block_sizes.agg(F.max("count")).first()[0] < 120_000


def test_window_columns_match_single_window_per_key(session, series):
    df = table(session, series).withColumn(
        "mark", F.when(F.col("value") > 2, F.col("step"))
    )
    actual = ordered.with_window_columns(
        df,
        BlockPartitioning.plan(df, ["key"], ["step"]),
        number=ordered.running_count(),
        highest=ordered.running_max(F.col("mark")),
        lowest=ordered.running_min(F.col("value")),
        total=ordered.key_total(F.col("step")),
        following=ordered.next_non_null("mark"),
    )
    expected = []
    for key, values in series.items():
        marks = [
            step for step, value in enumerate(values) if value is not None and value > 2
        ]
        for step in range(len(values)):
            running_max = max((mark for mark in marks if mark <= step), default=None)
            running_min = min(
                (v for v in values[: step + 1] if v is not None), default=None
            )
            next_mark = min((mark for mark in marks if mark > step), default=None)
            total = sum(range(len(values)))
            expected.append(
                (key, step, step + 1, running_max, running_min, total, next_mark)
            )
    assert_rows(actual.drop("value", "mark"), expected)


@pytest.mark.parametrize("min_length", [1, 2, 6])
def test_runs_span_block_boundaries(session, series, min_length):
    df = table(session, series)
    actual = label_runs(
        df, BlockPartitioning.plan(df, ["key"], ["step"]), "value", min_length
    )
    expected = []
    for key, values in series.items():
        start_flags = [
            b is None or a != b for a, b in itertools.pairwise([None, *values])
        ]
        run_ids = list(itertools.accumulate(map(int, start_flags)))
        for step, (is_start, run_id) in enumerate(zip(start_flags, run_ids)):
            next_step = step + 1 if step + 1 < len(values) else None
            expected.append(
                (key, step, is_start, run_id, run_ids.count(run_id), next_step)
            )
    label_cols = ("value_changed", "repeat_group", "num_repeats", "next_ts")
    filtered_expected = [row for row in expected if row[4] >= min_length]
    assert_rows(actual.select("key", "step", *label_cols), filtered_expected)


@pytest.mark.parametrize(
    ("run", "broken"),
    [
        ([(1.0, 2), (2.0, 2)], "has_one_value"),
        ([(1.0, 2), (None, 2)], "has_one_value"),
        ([(1.0, 1), (1.0, 2)], "has_one_length"),
        ([(1.0, 3), (1.0, 3)], "is_complete"),
        ([(1.0, 1)], "is_long_enough"),
    ],
)
def test_inconsistent_runs_fail_validation(spark, run, broken):
    df = make_df(spark, "value DOUBLE, num_repeats BIGINT", run)
    with pytest.raises(InvalidRunError, match=f"'{broken}': False"):
        require_valid_runs(df.withColumn("repeat_group", F.lit(1)), [], "value", 2)


def test_named_aggregates_match_statistics_module(session):
    rng = random.Random(3)
    groups = {
        "hot": [rng.random() for _ in range(300)] + [0.5] * 40,
        "even": [1.0, 2.0, 4.0, 4.0],
        "constant": [1e9 + 0.1] * 7,
        "single": [5.0],
    }
    df = table(session, {**groups, "only null": [None]})
    actual = aggregate_by_name(df, ["key"], "value", list(AGGREGATES))
    expected = [
        (key, statistics.median(v), max(v), statistics.mean(v), min(v), sum(v), len(v))
        + (
            (statistics.stdev(v), statistics.variance(v))
            if len(v) > 1
            else (None, None)
        )
        for key, v in groups.items()
    ]
    assert_rows(actual, expected)


def test_threshold_counts_preserve_medians_at_or_above_threshold(spark):
    groups = {
        str(values): list(values)
        for size in range(1, 6)
        for values in itertools.combinations_with_replacement(
            [1.0, 12.0, 15.0, 19.0, 40.0], size
        )
    }
    counts = threshold_counts(table(spark, groups), ["key"], "value", "median", 15)
    medians = aggregate_counts(
        counts, BlockPartitioning(["key"], ["value"]), ["median"]
    )
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_rows(
        medians.where("median >= 15"), [row for row in expected if row[1] >= 15]
    )


def test_unknown_aggregate_raises(spark, series):
    with pytest.raises(ValueError, match="middle"):
        aggregate_by_name(table(spark, series), ["key"], "value", ["middle"])


def test_positions_are_consecutive_across_partitions(strained):
    ranked = with_position(strained.range(500), [F.desc("id")])
    assert_rows(ranked, [(500 - i, i) for i in range(500)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [join_lookup, join_large])
def test_salted_join_matches_unsalted_join(strained, series, join, how):
    facts = table(strained, series | {None: [1.0]})
    lookup = make_df(
        strained, "key STRING, note INT", [("hot", 1), ("hot", 2), (None, 3), ("x", 4)]
    )
    salted = join(facts, lookup, ["key"], how, spread_by="step")
    assert_rows(salted, facts.join(lookup, "key", how).collect())


def test_only_hot_keys_are_salted_in_proportion_to_row_count(spark):
    counts = make_df(
        spark, "key STRING, count BIGINT", [("a", 24_000), ("b", 7990), ("c", 10)]
    )
    assert_rows(
        counts.select("key", hot_key_salts(counts, "key")),
        [("a", 24), ("b", 8), ("c", 1)],
    )


@pytest.mark.parametrize("size", [0, 1, 10])
def test_batches_contain_each_row_once_in_order(spark, size):
    batches = split_into_batches(spark.range(size), "id", 3)
    assert [row.id for batch in batches for row in sorted(batch.collect())] == list(
        range(size)
    )


def test_map_series_passes_complete_sorted_series(strained, series):
    def describe(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [(pdf["key"][0], len(pdf), pdf["step"].is_monotonic_increasing)]
        )

    schema = "key STRING, size BIGINT, is_sorted BOOLEAN"
    actual = map_series(
        table(strained, series), ["key"], ["step"], wrap_whole_series(describe), schema
    )
    assert_rows(actual, [(key, len(values), True) for key, values in series.items()])


def brute_force_components(edges):
    components = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [c for c in components if c not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    return [(node, min(component)) for component in components for node in component]


def test_connected_components_handle_long_chains(spark):
    chain = [f"n{i}" for i in random.Random(4).sample(range(200), 200)]
    edges = [
        *itertools.pairwise(chain),
        *((f"leaf{n}", "z-hub") for n in range(30)),
        ("x", "y"),
    ]
    assert_rows(
        connected_components(make_df(spark, "a STRING, b STRING", edges)),
        brute_force_components(edges),
    )


def test_connected_components_merge_high_degree_nodes_across_partitions(strained):
    edges = [
        *((leaf, 5000) for leaf in range(900)),
        *((1000, leaf) for leaf in range(1001, 1700)),
    ]
    edges += [(899, 1699), (6000, 6001)]
    actual = connected_components(
        make_df(strained, "a BIGINT, b BIGINT", [*edges, (7000, None)])
    )
    assert_rows(actual, brute_force_components(edges))


def test_edges_connect_members_sharing_at_least_two_items(spark):
    rng = random.Random(5)
    items = defaultdict(set)
    for i in range(150):
        items[f"m{i}"] |= {"everyone's", *(f"i{rng.randrange(900)}" for _ in range(3))}
    items["collector"] = {f"i{i}" for i in range(200)}
    rows = [
        (member, item)
        for member, member_items in items.items()
        for item in member_items
    ]
    edges = edges_from_shared_item_pairs(
        make_df(spark, "member STRING, item STRING", rows), "member", "item"
    )
    expected = [
        (a, b)
        for a, b in itertools.combinations(items, 2)
        if len(items[a] & items[b]) > 1
    ]
    assert sorted(brute_force_components(edges.collect())) == sorted(
        brute_force_components(expected)
    )


def test_edge_count_is_linear_when_all_members_share_same_items(spark):
    rows = [(f"m{i}", item) for i in range(1000) for item in "abc"]
    edges = edges_from_shared_item_pairs(
        make_df(spark, "member STRING, item STRING", rows), "member", "item"
    )
    assert 999 <= edges.count() <= 3 * 999

"""Tests comparing the generic operators with brute-force Python implementations."""

import math
import random
from datetime import date, timedelta
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from copaylake.operators.graph import connected_components, find_nearest_targets
from copaylake.operators.intervals import split_overlapping_ranges
from copaylake.operators.percentiles import (
    build_percentile_histogram,
    interpolated_percentile,
    nearest_rank_percentile,
)
from copaylake.operators.running import find_split_points, add_running_totals
from tests.support.feeds import collect_sorted_rows, table


@pytest.mark.parametrize("slice_width", [1, 17, 10_000])
def test_percentiles_are_exact_for_any_bucket_width(spark, slice_width):
    rng = random.Random(slice_width)
    groups = {
        f"of {size}": [rng.randint(-50, 200) for _ in range(size)]
        for size in (1, 2, 19, 20, 21, 500)
    }
    groups[None] = [5, 5, 5, 9]
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("of none", None)]
    histogram = build_percentile_histogram(
        table(spark, "name string, value int", rows), ["name"], "value", slice_width
    )
    quantile = Fraction(19, 20)
    result_df = histogram.groupBy("name").agg(
        nearest_rank_percentile("value", quantile),
        interpolated_percentile("value", quantile),
    )

    expected = {
        name: (
            sorted(values)[math.ceil(quantile * len(values)) - 1],
            pytest.approx(np.percentile(values, 95)),
        )
        for name, values in groups.items()
    }
    assert {
        name: tuple(percentiles) for name, *percentiles in result_df.collect()
    } == expected | {"of none": (None, None)}


@pytest.mark.parametrize("distinct_times", [1, 50])
def test_running_totals_for_skewed_key_match_with_and_without_split_points(
    spark, distinct_times
):
    rng = random.Random(distinct_times)
    keys = ["hot"] * 1500 + [f"key {i % 700}" for i in range(1500)]
    events = [
        (key, rng.randrange(distinct_times), event_id, rng.randint(-3, 9))
        for event_id, key in enumerate(keys)
    ]
    events_df = table(
        spark,
        "key string, time int, id int, amount int",
        rng.sample(events, len(events)),
    )
    split_points_df = find_split_points(events_df, "key", ["time", "id"])
    assert [
        (key, len(boundaries) > 3) for key, boundaries in split_points_df.collect()
    ] == [("hot", True)]

    expected, totals, previous_ids = [], {}, {}
    for key, _, event_id, amount in sorted(events):
        expected.append((event_id, totals.get(key, 0), previous_ids.get(key)))
        totals[key], previous_ids[key] = totals.get(key, 0) + amount, event_id
    for split_points in (split_points_df, None):
        result_df = add_running_totals(
            events_df, "key", ["time", "id"], split_points, ["amount"], F.col("id")
        )
        assert collect_sorted_rows(
            result_df, "id", "amount_before", "previous"
        ) == sorted(expected)


def test_uniformly_distributed_keys_have_no_split_points(spark):
    assert (
        find_split_points(
            spark.range(5000).withColumn("key", F.col("id") % 1000), "key", ["id"]
        )
        is None
    )


def test_split_overlapping_ranges_keeps_max_value_per_day(spark):
    rng = random.Random(3)
    ranges = []
    for i in range(400):
        start = date(1969, 6, 1) + timedelta(days=rng.randrange(400))
        end = start + timedelta(days=rng.choice([-3, 0, 1, 2, 15, 16, 64, 300]))
        ranges.append(
            (min(i, rng.randrange(60)), start, end, rng.choice([None, *range(9)]))
        )

    def explode_to_days(rows):
        for key, start, end, value in rows:
            yield from (
                (key, start + timedelta(days=offset), value)
                for offset in range((end - start).days + 1)
            )

    max_values = {}
    for key, day, value in explode_to_days(row for row in ranges if row[3] is not None):
        max_values[key, day] = max(value, max_values.get((key, day), value))
    ranges_df = table(
        spark, "key int, valid_from date, valid_to date, value int", ranges
    )
    periods = collect_sorted_rows(
        split_overlapping_ranges(ranges_df, ["key"], top=F.col("value"))
    )
    assert sorted(explode_to_days(periods)) == sorted(
        (*key_and_day, value) for key_and_day, value in max_values.items()
    )


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    shuffled_nodes = random.Random(4).sample(range(1000, 1100), 100)
    components = [
        list(range(100)),
        shuffled_nodes,
        list(range(2000, 2200)),
        [3000, 3001, 3002],
    ]
    edges = [
        *pairwise(components[0]),
        *pairwise(shuffled_nodes),
        *((2199, node) for node in components[2]),
    ]
    edges += [
        (3000, 3001),
        (3001, 3002),
        (3002, 3000),
        (3001, 3000),
        (4000, 4000),
        (4001, None),
    ]
    expected = sorted(
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    )
    assert (
        collect_sorted_rows(
            connected_components(table(spark, "src int, dst int", edges))
        )
        == expected
    )


def test_finds_nearest_target_and_breaks_ties_by_smallest_id(spark):
    edges = [
        *(
            (source, destination, 1)
            for source, destination in ["ab", "bc", "ca", "cy", "cx", "yx", "pq", "qp"]
        ),
        *[("d", "hub", 1), ("hub", "gate", 0), ("gate", "x", 0), ("d", "y", 1)],
    ]
    result_df = find_nearest_targets(
        table(spark, "src string, dst string, length int", edges),
        table(spark, "node string", [("x",), ("y",)]),
    )
    assert {
        node: (distance, target) for node, distance, target in result_df.collect()
    } == {
        **{"a": (3, "x"), "b": (2, "x"), "c": (1, "x"), "d": (1, "x")},
        **{"hub": (0, "x"), "gate": (0, "x"), "x": (0, "x"), "y": (0, "y")},
    }

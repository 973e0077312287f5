import random
import statistics
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from coinstrata import schemas
from coinstrata.operators import skew
from coinstrata.operators.components import connected_components
from coinstrata.operators.dates import (
    build_load_calendar,
    filter_by_dates,
    count_rows_by_date,
)
from coinstrata.operators.ordered import OrderedGroups
from coinstrata.operators.reuse import materialize
from coinstrata.operators.top import top_n
from tests.builders import day, make_df, make_quote
from tests.compare import assert_rows

ITEM_SCHEMA = schemas.build_schema(
    item=schemas.LONG, group=schemas.STRING, value=schemas.LONG
)
EDGE_SCHEMA = schemas.build_schema(near=schemas.LONG, far=schemas.LONG)


@pytest.fixture(scope="module")
def items():
    """Return skewed rows: most share a group, a third share a value, and some exceed double precision (2**53)."""
    rng = random.Random(3)
    return [
        {
            "item": item,
            "group": rng.choices(["hot", "warm", f"lone-{item}"], [80, 19, 1])[0],
            "value": rng.choice(
                [42, rng.randint(-500, 500), 2**60 + rng.randint(0, 40)]
            ),
        }
        for item in range(3000)
    ]


def values_by_group(items, descending=False):
    groups = defaultdict(list)
    for row in sorted(items, key=lambda row: row["value"], reverse=descending):
        groups[row["group"]].append(row["value"])
    return groups


def make_ordered_groups(spark, items, keys=("group",), **kwargs):
    return OrderedGroups(
        make_df(spark, items, ITEM_SCHEMA), keys, "value", spread_by="item", **kwargs
    )


@pytest.mark.parametrize("descending", [False, True])
def test_ranks_match_python_reference(spark, items, descending):
    groups = values_by_group(items, descending)
    ranked_df = make_ordered_groups(spark, items, descending=descending).with_rank(
        "rank"
    )
    expected = [
        (row["item"], groups[row["group"]].index(row["value"]) + 1) for row in items
    ]
    assert_rows(ranked_df.select("item", "rank"), expected)


def test_running_totals_match_python_reference(spark, items):
    totals_df = make_ordered_groups(spark, items).with_running_total(
        F.col("value").cast("decimal(20,0)")
    )
    actual = [
        (
            row.group,
            row.position,
            int(row.running_total),
            row.group_size,
            int(row.group_total),
        )
        for row in totals_df.collect()
    ]
    expected = [
        (group, position, running_total, len(values), sum(values))
        for group, values in values_by_group(items).items()
        for position, running_total in enumerate(accumulate(values), 1)
    ]
    assert_rows(actual, expected)


def test_medians_are_exact_and_skip_nulls(spark):
    rng = random.Random(4)
    rows = [
        {"item": item, "group": f"of-{size}", "value": rng.randint(0, 60)}
        for size in (1, 2, 3, 10, 11, 400, 401)
        for item in range(size)
    ]
    null_rows = [{"item": -1, "group": "of-2", "value": None}]
    expected = [
        (key, float(statistics.median(values)))
        for key, values in values_by_group(rows).items()
    ]
    assert_rows(make_ordered_groups(spark, rows + null_rows).median("median"), expected)


def test_skewed_groups_and_values_are_split_into_small_buckets(spark, items):
    max_bucket_size = (
        make_ordered_groups(spark, items).piece_sizes().agg(F.max("rows")).first()[0]
    )
    assert max_bucket_size < len(items) / 12


def test_ranking_empty_input_returns_no_rows(spark):
    assert make_ordered_groups(spark, [], keys=()).with_rank("rank").collect() == []


@pytest.mark.parametrize("size", [3, 1200])
def test_top_n_handles_small_and_large_limits(spark, items, size):
    top_df = top_n(
        make_df(spark, items, ITEM_SCHEMA),
        ["group"],
        [F.desc("value"), F.asc("item")],
        size,
    )
    expected = [
        (group, position, value)
        for group, values in values_by_group(items, descending=True).items()
        for position, value in enumerate(values[:size], 1)
    ]
    assert_rows(top_df.select("group", "list_position", "value"), expected)


@pytest.mark.parametrize("largest_group", [None, 3000])
def test_group_aggregates_match_with_and_without_salting(spark, items, largest_group):
    actual_df = skew.with_group_aggregate(
        make_df(spark, items, ITEM_SCHEMA),
        ["group"],
        "size",
        F.sum,
        F.lit(1),
        spread_by=["item"],
        largest_group=largest_group,
    )
    groups = values_by_group(items)
    assert_rows(
        actual_df, [(*row.values(), len(groups[row["group"]])) for row in items]
    )


@pytest.mark.parametrize("largest_broadcast", [0, 100])
def test_skew_join_matches_inner_join(spark, items, largest_broadcast):
    items_df = make_df(spark, items, ITEM_SCHEMA)
    lookup_rows = [
        {"group": group, "note": note} for group in ("hot", "absent") for note in "ab"
    ]
    lookup_df = make_df(
        spark,
        lookup_rows,
        schemas.build_schema(group=schemas.STRING, note=schemas.STRING),
    )
    joined_df = skew.join_skewed(
        items_df, lookup_df, "group", ["item"], largest_broadcast
    )
    assert_rows(joined_df, items_df.join(lookup_df, "group"))


def reference_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return [(node, label) for node, label in labels.items() if node != label]


@pytest.mark.parametrize("largest_unsplit_group", [0, skew.LARGEST_UNSPLIT_GROUP])
def test_connected_components_on_path_star_and_random_graphs(
    spark, monkeypatch, largest_unsplit_group
):
    monkeypatch.setattr(skew, "LARGEST_UNSPLIT_GROUP", largest_unsplit_group)
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(150)]
    edges += [(1999, node) for node in range(1000, 1200)]
    edges += [(rng.randint(2000, 2200), rng.randint(2000, 2200)) for _ in range(130)]
    edges += [(3000, 3000), (3002, 3001), (3001, 3002)]
    edges_df = make_df(
        spark, [{"near": src, "far": dst} for src, dst in edges], EDGE_SCHEMA
    )
    assert_rows(connected_components(edges_df), reference_connected_components(edges))


def test_empty_graph_has_no_components(spark):
    assert connected_components(make_df(spark, [], EDGE_SCHEMA)).collect() == []


def test_load_calendar_skips_missing_dates(spark):
    bronze_df = make_df(
        spark, [make_quote("a", 0), make_quote("b", 0), make_quote("a", 5)]
    )
    assert_rows(
        build_load_calendar(bronze_df),
        [(day(0), 1, None, day(5)), (day(5), 2, day(0), None)],
    )
    assert count_rows_by_date(filter_by_dates(bronze_df, [day(0), day(1)])) == {
        day(0): 2
    }
    assert count_rows_by_date(filter_by_dates(bronze_df, [])) == {}


def test_materialize_writes_to_checkpoint_directory(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert_rows(materialized_df, [(0,), (1,), (2,)])

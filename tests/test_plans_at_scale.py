"""Test physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from coinstrata import schemas
from coinstrata.catalog import QUERIES
from coinstrata.layers.bronze import build_bronze, validate_responses
from coinstrata.layers.silver import build_silver, merge_silver
from coinstrata.sources.datasets import read_bronze, read_delivery, read_responses
from coinstrata.sources.tables import DatedTable
from tests.builders import day, make_quote


def final_plan(rows):
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffle_keys(plan):
    """Return the key columns of each hash shuffle, ordered from the scan upwards."""
    shuffles = re.findall(r"- Exchange hashpartitioning\((.*?), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", keys).split(", ") for keys in reversed(shuffles)]


def scanned_columns(rows):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", final_plan(rows))
    return [set(re.sub(r"#\d+L?", "", scan).split(",")) for scan in scans]


def aggregate_row_counts(node):
    """Return the output row count of each aggregate node in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return aggregate_row_counts(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return aggregate_row_counts(node.plan())
    children = map(node.children().apply, range(node.children().size()))
    counts = [count for child in children for count in aggregate_row_counts(child)]
    if node.nodeName().endswith("Aggregate"):
        counts.append(node.metrics().apply("numOutputRows").value())
    return counts


def test_report_scans_once_and_prunes_columns(spark, odd_dir):
    required_columns = {
        "id",
        "ingestion_date",
        "last_updated",
        "ingestion_ts",
        "market_cap",
    }
    assert scanned_columns(QUERIES["market_cap_by_tier"](spark, odd_dir)) == [
        required_columns
    ]
    assert scanned_columns(QUERIES["bronze_audit"](spark, odd_dir)) == [
        {"ingestion_date"}
    ]


@pytest.mark.parametrize(
    "name",
    [
        "coin_max_drawdown",
        "daily_price_fill",
        "dim_coin_history",
        "period_to_date_volume",
        "price_changes_from_history",
        "price_ema_trend",
        "rolling_price_stats",
        "volume_spikes",
    ],
)
def test_quotes_are_deduplicated_before_shuffle_by_coin(spark, odd_dir, name):
    plan = final_plan(QUERIES[name](spark, odd_dir))
    snapshot_keys, coin_keys = shuffle_keys(plan)
    assert (snapshot_keys[-2:], coin_keys) == (["id", "ingestion_date"], ["coin_id"])
    assert re.search(r"WindowGroupLimit .* 1, Partial", plan)
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["headline_cards", "market_cap_by_tier"])
def test_full_history_report_partially_aggregates_before_shuffle_by_coin(
    spark, odd_dir, name
):
    plan = final_plan(QUERIES[name](spark, odd_dir))
    assert re.search(r"Exchange hashpartitioning\(coin_id.*\n.*partial_max_by", plan)
    assert "windowspecdefinition(coin_id" not in plan


def test_calendar_rollup_does_not_aggregate_at_coin_day_grain(run_query):
    bronze_rows = [
        make_quote(f"coin-{coin}", day_offset, name=f"Coin {coin}", market_cap=coin)
        for coin in range(100)
        for day_offset in range(90)
    ]
    rollup_df = run_query("measures_calendar_rollup", bronze_rows)
    assert final_plan(rollup_df).count("FileScan") == 1
    assert (
        max(aggregate_row_counts(rollup_df._jdf.queryExecution().executedPlan()))
        < len(bronze_rows) / 4
    )


def test_silver_reuses_exchange_and_avoids_sort_merge_join(spark, odd_dir):
    plan = final_plan(build_silver(read_bronze(spark, odd_dir)))
    assert plan.count("FileScan") == 1
    assert "ReusedExchange" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", ["gold_audit", "metric_totals"])
def test_report_with_dominance_scans_and_deduplicates_once(spark, odd_dir, name):
    plan = final_plan(QUERIES[name](spark, odd_dir))
    assert (
        plan.count("FileScan")
        == len(re.findall(r"WindowGroupLimit .* 1, Partial", plan))
        == 1
    )


def test_merge_scans_silver_and_delivery_once_each(spark, lake, odd_dir):
    delivery_df = read_delivery(spark, odd_dir)
    lake.silver.append(build_silver(delivery_df))
    assert (
        final_plan(merge_silver(lake.silver.read(), delivery_df)).count("FileScan") == 2
    )


def test_response_body_is_rewritten_and_parsed_once(spark, odd_dir):
    bronze_df = build_bronze(validate_responses(read_responses(spark, odd_dir)))
    for plan in map(
        final_plan, [bronze_df, QUERIES["payload_schema_drift"](spark, odd_dir)]
    ):
        assert plan.count("from_json") == plan.count("regexp_replace") == 1


def test_volume_baseline_is_sorted_once(spark, odd_dir):
    assert final_plan(QUERIES["volume_spikes"](spark, odd_dir)).count("sort_array") == 1


def test_large_date_partition_is_written_by_multiple_tasks(spark, tmp_path):
    hashed_date = F.date_add(F.lit(day(1)), F.hash("id") % 2)
    skewed_date = F.when(F.col("id") % 3 == 0, day(0)).otherwise(hashed_date)
    df = spark.range(0, 90_000, numPartitions=8).select(
        skewed_date.alias("ingestion_date"), "id"
    )
    table = DatedTable(spark, str(tmp_path), schemas.build_schema(df.schema))
    config_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(config_key, "64k")
    try:
        assert table.append(df) == 90_000
    finally:
        spark.conf.unset(config_key)
    assert len(table.read([day(0)]).inputFiles()) >= 4

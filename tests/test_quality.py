"""Test data quality checks whose persisted results or findings are not covered by the SQL specs."""

from coinstrata.layers.silver import SNAPSHOT_KEY, build_snapshots
from coinstrata.plans.bronze_load import append_delivery
from coinstrata.plans.refresh import load_delivery
from coinstrata.plans.silver_load import upsert_silver
from coinstrata.quality import quotes
from coinstrata.quality.loads import column_profile
from coinstrata.quality.progress import reconcile
from coinstrata.sources.datasets import read_bronze
from coinstrata.sources.lake import Lake
from tests.builders import day, make_df, make_quote
from tests.compare import assert_rows


def test_every_snapshot_is_either_valid_or_quarantined(spark, lake, odd_dir):
    snapshots_df = build_snapshots(read_bronze(spark, odd_dir))
    quotes.validate_and_store_quotes(lake, snapshots_df)
    reopened_lake = Lake(spark, lake.root)
    valid_df = quotes.read_valid_quotes(reopened_lake)
    quarantined_df = quotes.read_quarantined_quotes(reopened_lake)
    assert_rows(valid_df.unionByName(quarantined_df.drop("broken_rules")), snapshots_df)
    assert (
        quotes.with_rule_violations(valid_df).filter("size(broken_rules) > 0").isEmpty()
    )
    assert quarantined_df.filter("size(broken_rules) = 0").isEmpty()


def test_valid_quotes_are_not_quarantined(spark, lake):
    valid_quote = make_quote(
        "a", 0, current_price=1.0, market_cap=1, ath=0.0, low_24h=2.0, max_supply=0.0
    )
    quotes.validate_and_store_quotes(
        lake, build_snapshots(make_df(spark, [valid_quote]))
    )
    assert quotes.read_quarantined_quotes(lake).isEmpty()
    assert_rows(quotes.read_valid_quotes(lake).select(*SNAPSHOT_KEY), [("a", day(0))])


def test_column_profile_distinguishes_large_integers_but_not_signed_zeros(spark):
    rows = [
        make_quote("a", 0, market_cap=2**60, ath=0.0),
        make_quote("b", 0, market_cap=2**60 + 1, ath=-0.0),
    ]
    profile_df = column_profile(
        make_df(spark, rows).select("ingestion_date", "market_cap", "ath")
    )
    counts_df = profile_df.select("column_name", "zero_count", "distinct_count")
    assert_rows(counts_df, [("market_cap", 0, 2), ("ath", 2, 1)])


def test_reconciliation_finds_missing_dates_ignored_rows_and_changed_values(
    spark, lake
):
    tied_quotes = [make_quote("a", 0, market_cap=cap) for cap in (3, 2, 1, 4)]
    load_delivery(
        lake,
        make_df(
            spark, [*tied_quotes, make_quote("a", 1), make_quote("a", 2, market_cap=1)]
        ),
    )
    lake.bronze.append(make_df(spark, [make_quote("ignored", 1)]))
    upsert_silver(lake, make_df(spark, [make_quote("a", 2, hour=9, market_cap=2)]))
    append_delivery(lake, make_df(spark, [make_quote("a", 3)]))
    assert_rows(
        reconcile(lake),
        [
            (day(0), 1, 1, 1, "agrees", "agrees"),
            (day(1), 2, 1, 1, "differs", "agrees"),
            (day(2), 1, 1, 1, "differs", "differs"),
            (day(3), 1, 0, 0, "missing", "missing"),
        ],
    )

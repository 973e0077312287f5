"""Test the silver and gold layers against hand-calculated values."""

import pytest

from coinstrata import schemas
from coinstrata.layers import gold, silver
from coinstrata.quality.audits import audit_bronze, audit_gold, audit_silver
from coinstrata.reporting.star import Star
from tests.builders import BILLION, day, make_df, make_quote, two_day_market
from tests.compare import assert_rows


@pytest.fixture(scope="module")
def bronze(spark):
    return make_df(spark, two_day_market())


def test_silver_derives_the_four_coin_metrics(spark, bronze):
    silver_df = silver.build_silver(bronze)
    assert silver_df.dtypes == make_df(spark, [], schemas.SILVER).dtypes
    assert_rows(
        silver_df.select("ingestion_date", "symbol", *schemas.SILVER.names[-4:]),
        [
            (day(0), "ALP", 50.0, 0.05, 50.0, "Large Cap"),
            (day(0), "BET", 25.0, 0.1, 45.0, "Mid Cap"),
            (day(0), "GAM", None, 0.0, 5.0, "Mid Cap"),
            (day(1), "ALP", 39.0, 0.1, 39.25, "Mid Cap"),
            (day(1), "BET", 37.5, 0.05, 60.0, "Large Cap"),
            (day(1), "DEL", 25.0, 0.0, 0.5, "Small Cap"),
            (day(1), "EPS", 10.0, 0.02, 0.25, "Micro Cap"),
            (day(1), "ZET", None, None, None, "Micro Cap"),
        ],
    )


def test_silver_fills_nulls_with_zero_in_exactly_four_columns(spark):
    row = silver.build_silver(make_df(spark, [make_quote("a", 0)])).first().asDict()
    assert {name for name, value in row.items() if value == 0.0} == {
        "total_supply",
        "max_supply",
        "price_change_percentage_7d_in_currency",
        "price_change_percentage_30d_in_currency",
    }


def test_deduplication_orders_by_last_updated_then_ingestion_time(spark):
    rows = [
        make_quote(
            "a", 0, hour=6, last_updated="2024-12-29T01:00:00-05:00", name="freshest"
        ),
        make_quote("a", 0, hour=7, last_updated="2024-12-29T05:00:00.000Z"),
        make_quote("a", 0, hour=8, last_updated="n/a"),
        make_quote("b", 0, hour=6, last_updated=None),
        make_quote("b", 0, hour=7, last_updated="", name="latest load"),
    ]
    snapshots_df = silver.build_snapshots(make_df(spark, rows)).select("id", "name")
    assert_rows(snapshots_df, [("a", "freshest"), ("b", "latest load")])


def test_deduplication_breaks_timestamp_ties_deterministically(spark):
    rows = [
        make_quote("a", 0, market_cap=cap, name=name)
        for cap in (1, 2, 3)
        for name in "xy"
    ]
    silver_df = silver.build_silver(make_df(spark, rows))
    assert_rows(
        silver_df, silver.build_silver(make_df(spark, reversed(rows)).repartition(4))
    )
    assert_rows(silver_df.select("market_dominance_pct"), [(100.0,)])
    assert_rows(
        *(
            gold.dim_coin_from_bronze(make_df(spark, ordering))
            for ordering in (rows, rows[::-1])
        )
    )


def test_dominance_is_correct_when_daily_total_overflows_bigint(spark):
    bronze_df = make_df(
        spark, [make_quote(coin_id, 0, market_cap=2**62) for coin_id in "abcd"]
    )
    assert_rows(
        silver.build_silver(bronze_df).select("market_dominance_pct"), [(25.0,)] * 4
    )


def test_dim_coin_retains_delisted_coins(bronze):
    dim_coin_df = gold.build_dim_coin(silver.build_silver(bronze))
    assert_rows(dim_coin_df, gold.dim_coin_from_bronze(bronze))
    assert_rows(
        dim_coin_df.select("coin_id", "name", "current_rank", "market_cap_category"),
        [
            ("alpha", "Alpha Prime", 2, "Mid Cap"),
            ("beta", "Beta", 1, "Large Cap"),
            ("gamma", "Gamma", 3, "Mid Cap"),
            ("delta", "Twin", 3, "Small Cap"),
            ("eps", "Twin", 4, "Micro Cap"),
            ("zeta", "Zeta", None, "Micro Cap"),
        ],
    )


def test_reverting_to_earlier_values_creates_new_scd2_version(spark):
    names = {0: "Old", 1: "Old", 5: None, 6: None, 9: "Old"}
    bronze_df = make_df(
        spark,
        [make_quote("a", day_offset, name=name) for day_offset, name in names.items()],
    )
    assert_rows(
        gold.build_coin_versions(silver.build_silver(bronze_df)).drop(
            "symbol", "market_cap_category"
        ),
        [
            ("a", 1, "Old", day(0), day(5), False),
            ("a", 2, None, day(5), day(9), False),
            ("a", 3, "Old", day(9), None, True),
        ],
    )


def test_audits_summarize_each_layer_by_date(bronze):
    assert_rows(audit_bronze(bronze), [(day(1), 5), (day(0), 4)], ordered=True)
    assert_rows(
        audit_silver(silver.build_silver(bronze)),
        [(day(1), 5, 20.0, 27.88, 4), (day(0), 3, 20.0, 37.5, 2)],
        ordered=True,
    )
    assert_rows(
        audit_gold(Star.from_bronze(bronze)),
        [
            (day(1), 2024, "December", 5, 20.0, 27.88, 25.0),
            (day(0), 2024, "December", 3, 20.0, 37.5, 33.3333),
        ],
        ordered=True,
    )


def test_orphan_facts_are_included_in_labelled_and_excluded_from_matched(spark):
    full_star = Star.from_bronze(
        make_df(
            spark, [make_quote(c, n, market_cap=BILLION) for c in "ab" for n in (0, 1)]
        )
    )
    star = Star(
        full_star.facts,
        full_star.coins.filter("coin_id = 'a'"),
        full_star.dates.filter("is_weekend"),
    )
    key_columns = ["coin_id", "ingestion_date"]
    assert star.labelled().count() == 4
    assert_rows(star.matched().select(*key_columns), [("a", day(0))])
    assert_rows(
        star.orphans().select(*key_columns),
        [("a", day(1)), ("b", day(0)), ("b", day(1))],
    )
    assert_rows(audit_gold(star).select("total_coins", "market_cap_usd_bn"), [(1, 1.0)])

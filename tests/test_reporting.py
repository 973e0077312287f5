"""Check measures and the dashboard against hand-calculated values."""

import pytest

from coinstrata.layers.silver import build_snapshots
from coinstrata.plans.refresh import load_delivery
from coinstrata.reporting import dashboard
from coinstrata.reporting.measures import (
    TIER,
    evaluate,
    sum_metrics,
    with_decimal_amounts,
)
from coinstrata.reporting.star import Star, label_snapshots, aggregate_snapshots_by_coin
from coinstrata.sources.lake import Lake
from tests.builders import BILLION, day, make_df, make_quote, two_day_market
from tests.compare import assert_rows


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("reporting")))
    load_delivery(lake, make_df(spark, two_day_market()))
    return lake


@pytest.fixture(scope="module")
def facts(loaded):
    return Star.stored(loaded).labelled()


def labelled(spark, rows):
    return label_snapshots(build_snapshots(make_df(spark, rows)))


def test_labelled_facts_from_bronze_match_stored_star_schema(spark, facts):
    assert_rows(labelled(spark, two_day_market()).select(*facts.columns), facts)


def test_evaluates_all_measures_over_all_dates(facts):
    assert_rows(
        evaluate(facts), [(40 * BILLION, 2_786_000_006, 186.5 / 6, "Beta", 1.0, 52.5)]
    )


def test_measures_from_coin_totals_match_measures_from_facts(spark, loaded, facts):
    totals_df = Star.stored(loaded).coin_totals()
    assert_rows(
        aggregate_snapshots_by_coin(build_snapshots(make_df(spark, two_day_market()))),
        totals_df,
    )
    for group_cols, filters in [
        ([], {}),
        ([TIER], {TIER: ["Mid Cap"]}),
        ([], {"name": ["Nobody"]}),
    ]:
        assert_rows(
            *(evaluate(df, by=group_cols, filters=filters) for df in (totals_df, facts))
        )


def test_wide_coin_totals_stay_exact_beyond_bigint_range(spark):
    rows = [
        make_quote("a", day_offset, market_cap=2**62 + 1) for day_offset in range(32)
    ]
    totals_df = aggregate_snapshots_by_coin(
        build_snapshots(make_df(spark, rows)), wide=True
    )
    assert evaluate(totals_df, ["total_market_cap"]).first()[0] == 2**67 + 32
    assert (
        dashboard.build_overview(totals_df)["market_cap_card"].first().amount == 2.0**67
    )


def test_historical_dates_use_current_coin_names(facts):
    top_coin_df = evaluate(facts, ["top_coin"], filters={"ingestion_date": [day(0)]})
    assert_rows(top_coin_df, [("Alpha Prime",)])


def test_only_dominance_overrides_tier_filter(facts):
    measures = ["total_market_cap", "top_coin", "large_cap_dominance"]
    mid_cap_df = evaluate(facts, measures, filters={TIER: ["Mid Cap"]})
    assert_rows(mid_cap_df, [(18_850_000_000, "Alpha Prime", 21 / 18.85 * 100)])


def test_dominance_overrides_tier_grouping_and_keeps_other_filters(facts):
    filters = {TIER: ["Small Cap", "Micro Cap"], "is_weekend": [False]}
    by_tier_df = evaluate(facts, ["large_cap_dominance"], [TIER], filters)
    assert_rows(by_tier_df, [("Small Cap", 12_000.0), ("Micro Cap", 24_000.0)])


def test_measures_are_null_when_no_facts_match(facts):
    assert_rows(evaluate(facts, filters={TIER: []}), [(None,) * 6])
    assert evaluate(facts, by=["name"], filters={"name": ["Nobody"]}).collect() == []


def test_unknown_measure_or_column_raises(facts):
    with pytest.raises(ValueError, match="median_price"):
        evaluate(facts, ["median_price"])
    with pytest.raises(ValueError, match=TIER.upper()):
        evaluate(facts, filters={TIER.upper(): ["Mid Cap"]})


def test_top_coin_groups_by_name_and_breaks_ties_by_ascending_name(spark):
    coins = [(0, "Twin", 3), (0, "Twin", 3), (0, "Solo", 5), (1, "a", 1), (1, "B", 1)]
    coins += [(2, None, 1), (2, "A", 1), (3, "A", None), (3, "Negative", -1)]
    rows = [
        make_quote(str(i), n, name=name, market_cap=cap)
        for i, (n, name, cap) in enumerate(coins)
    ]
    assert_rows(
        evaluate(labelled(spark, rows), ["top_coin"], ["ingestion_date"]),
        [(day(0), "Twin"), (day(1), "B"), (day(2), None), (day(3), "Negative")],
    )


def test_filter_can_select_null_names(spark):
    facts = labelled(
        spark,
        [make_quote("a", 0, market_cap=1), make_quote("b", 0, name="B", market_cap=2)],
    )
    assert_rows(evaluate(facts, ["total_market_cap"], filters={"name": [None]}), [(1,)])


def test_decimal_totals_stay_exact_beyond_bigint_range(spark):
    facts = labelled(
        spark,
        [make_quote("a", day_offset, market_cap=2**62 + 1) for day_offset in range(4)],
    )
    assert (
        evaluate(with_decimal_amounts(facts), ["total_market_cap"]).first()[0]
        == 2**64 + 4
    )
    assert evaluate(facts, ["large_cap_dominance"]).first()[0] == 100
    assert dashboard.build_overview(facts)["market_cap_card"].first().amount == 2.0**64


def test_sum_metrics_applies_filter(facts):
    sums_df = sum_metrics(
        facts, ["day_name"], {"name": ["Twin"]}, ["current_price", "total_volume"]
    )
    assert_rows(sums_df, [("Monday", 0.6, 1_000_004)])


def test_published_overview_has_expected_values(loaded):
    dashboard.publish_overview(loaded)
    overview = dashboard.read_published_overview(loaded)
    expected_ath = [("Alpha Prime", 44.5), ("Beta", 31.25), ("Twin", 17.5)]
    expected_caps = [
        ("Large Cap", 21e9),
        ("Mid Cap", 18.85e9),
        ("Small Cap", 1e8),
        ("Micro Cap", 5e7),
    ]
    assert_rows(overview["ath_by_coin"], expected_ath, ordered=True)
    assert_rows(overview["market_cap_by_tier"], expected_caps, ordered=True)
    assert_rows(overview["market_cap_card"], [(None, 40e9)])
    assert_rows(overview["top_coin_card"], [("Beta", 21e9)])


def test_name_filter_applies_to_all_visuals(facts):
    assert_rows(
        dashboard.union_visuals(dashboard.build_overview(facts, {"name": ["Twin"]})),
        [
            ("ath_by_coin", "Twin", 17.5),
            ("market_cap_by_tier", "Small Cap", 1e8),
            ("market_cap_by_tier", "Micro Cap", 5e7),
            ("market_cap_card", None, 1.5e8),
            ("top_coin_card", "Twin", 1.5e8),
        ],
    )

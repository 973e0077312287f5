"""The overview page: two charts and two cards, with cross-filtering.

Visuals are computed from partial sums per coin name and tier, so the facts are read once per page.
Pre-aggregated coin totals can replace the facts unless a selection filters on more than name and
tier. Each visual is a table of ``label`` and ``amount``.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.functions.numbers import safe_divide, to_wide_decimal
from coinstrata.operators.ordered import OrderedGroups
from coinstrata.operators.reuse import materialize
from coinstrata.reporting.measures import (
    TIER,
    Filters,
    evaluate,
    measure,
    passes,
    roll_up,
    roll_up_names,
    compute_partial_sums,
    with_decimal_amounts,
)
from coinstrata.reporting.selections import partial_sums_by_selection
from coinstrata.reporting.star import Star
from coinstrata.sources.lake import Lake

logger = logging.getLogger(__name__)

CHARTS = ("ath_by_coin", "market_cap_by_tier")
VISUALS = (*CHARTS, "market_cap_card", "top_coin_card")


def build_overview(
    facts: DataFrame, selection: Filters | None = None
) -> dict[str, DataFrame]:
    """Build the four visuals from the labelled facts that match ``selection``."""
    return _build_page_visuals(
        _aggregate_by_name_and_tier(facts.filter(passes(selection or {}))), []
    )


def overview_by_selection(facts: DataFrame, selections: DataFrame) -> DataFrame:
    """Build the four visuals for every saved filter, each sorted by amount descending.

    A selection that matches no facts yields empty charts, and cards with a null label and amount.
    """
    group_keys = ["selection_id"]
    partial_sums = partial_sums_by_selection(
        with_decimal_amounts(facts), selections
    ).filter("in_scope")
    name_tier_sums = materialize(roll_up(partial_sums, [*group_keys, "name", TIER]))
    placeholders = selections.select(*group_keys, F.lit(0).alias("fact_count"))
    visuals = union_visuals(
        _build_page_visuals(
            name_tier_sums.unionByName(placeholders, allowMissingColumns=True),
            group_keys,
        )
    )
    return visuals.select(*group_keys, "visual", "label", "amount").orderBy(
        *group_keys, "visual", F.desc("amount"), "label"
    )


def publish_overview(lake: Lake, selection: Filters | None = None) -> None:
    """Write one table per visual, all from the same version of the gold layer."""
    star = Star.stored(lake)
    is_coin_level_filter = set(selection or {}) <= {"coin_id", "name", TIER}
    facts = star.coin_totals(wide=True) if is_coin_level_filter else star.labelled()
    for name, df in build_overview(facts, selection).items():
        rows_written = lake.report(name).overwrite(_sort_for_display(name, df))
        logger.info("%s: %d rows written", name, rows_written)


def read_published_overview(lake: Lake) -> dict[str, DataFrame]:
    """Read the published visuals."""
    return {name: _sort_for_display(name, lake.report(name).read()) for name in VISUALS}


def union_visuals(visuals: dict[str, DataFrame]) -> DataFrame:
    """Union the visuals into one DataFrame, with a ``visual`` column identifying each."""
    tagged_visuals = (
        df.select(F.lit(name).alias("visual"), "*") for name, df in visuals.items()
    )
    return reduce(DataFrame.unionByName, tagged_visuals)


def tier_clicks(facts: DataFrame) -> DataFrame:
    """For each tier in the donut chart, return the other three visuals cross-filtered by it."""
    visuals = union_visuals(
        _build_name_visuals(_aggregate_by_name_and_tier(facts), [TIER])
    )
    return visuals.select(
        F.col(TIER).alias("selected_tier"), "visual", "label", "amount"
    )


def name_clicks(facts: DataFrame) -> DataFrame:
    """For each coin name, return the donut slices and market cap card cross-filtered by it."""
    card_market_cap = F.sum("cap_sum").over(Window.partitionBy("name"))
    return _drop_null_market_cap(compute_partial_sums(facts, ["name", TIER])).select(
        F.col("name").alias("selected_name"),
        TIER,
        measure("total_market_cap").alias("slice_market_cap"),
        card_market_cap.alias("card_market_cap"),
    )


def ath_chart(facts: DataFrame, selection: Filters | None = None) -> DataFrame:
    """Build the column chart with each name's ``chart_rank``; equal means share a rank."""
    means = evaluate(facts, ["avg_price_vs_ath"], ["name"], selection)
    bars = means.filter(F.col("avg_price_vs_ath").isNotNull())
    ordered = OrderedGroups(
        bars, [], "avg_price_vs_ath", spread_by="name", descending=True
    )
    return ordered.with_rank("chart_rank").orderBy("chart_rank", "name")


def tier_donut(facts: DataFrame, selection: Filters | None = None) -> DataFrame:
    """Build the donut chart with each tier's percentage of total market cap, largest first."""
    per_tier = _drop_null_market_cap(
        compute_partial_sums(facts.filter(passes(selection or {})), [TIER])
    )
    grand_total = F.sum(to_wide_decimal(F.col("cap_sum"))).over(Window.partitionBy())
    share = safe_divide(F.col("cap_sum"), grand_total) * 100
    return per_tier.select(
        TIER, measure("total_market_cap"), share.alias("share_pct")
    ).orderBy(F.desc("total_market_cap"), TIER)


def _aggregate_by_name_and_tier(facts: DataFrame) -> DataFrame:
    return materialize(
        compute_partial_sums(with_decimal_amounts(facts), ["name", TIER])
    )


def _build_page_visuals(
    name_tier_sums: DataFrame, group_keys: Sequence[str]
) -> dict[str, DataFrame]:
    per_tier = _drop_null_market_cap(roll_up(name_tier_sums, [*group_keys, TIER]))
    donut = _select_visual_columns(per_tier, group_keys, F.col(TIER), F.col("cap_sum"))
    return {
        "market_cap_by_tier": donut,
        **_build_name_visuals(
            roll_up(name_tier_sums, [*group_keys, "name"]), group_keys
        ),
    }


def _build_name_visuals(
    per_name: DataFrame, group_keys: Sequence[str]
) -> dict[str, DataFrame]:
    """Build the column chart and both cards for each group, from one row per group and name."""
    bars = _select_visual_columns(
        per_name, group_keys, F.col("name"), measure("avg_price_vs_ath")
    )
    cards = roll_up_names(per_name, group_keys)
    return {
        "ath_by_coin": bars.filter(F.col("amount").isNotNull()),
        "market_cap_card": _select_visual_columns(
            cards, group_keys, F.lit(None), F.col("cap_sum")
        ),
        "top_coin_card": _select_visual_columns(
            cards, group_keys, F.col("top_coin"), F.col("top_coin_cap")
        ),
    }


def _sort_for_display(name: str, df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("amount"), "label") if name in CHARTS else df


def _drop_null_market_cap(partial_sums: DataFrame) -> DataFrame:
    return partial_sums.filter(F.col("cap_sum").isNotNull())


def _select_visual_columns(
    partial_sums: DataFrame, group_keys: Sequence[str], label: Column, amount: Column
) -> DataFrame:
    return partial_sums.select(
        *group_keys,
        label.cast("string").alias("label"),
        amount.cast("double").alias("amount")
    )

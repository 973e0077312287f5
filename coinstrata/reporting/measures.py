"""The six report measures, evaluated for any grouping and filters.

- ``total_market_cap``, ``total_volume_24h``: sums over all facts in scope, across dates.
- ``avg_price_vs_ath``, ``avg_price_change_7d``: unweighted means, including zero-filled values.
- ``top_coin``: the name with the highest total market cap. Coins that share a name are aggregated
  together, and ties are broken by name in ascending order.
- ``large_cap_dominance``: the market cap of current large-cap coins as a percentage of the total.
  Its numerator overrides any grouping or filter on the tier, so it can exceed 100.

Measures are not rounded and are null for empty input. All are computed from additive partial sums,
so a coarser report can be rolled up from a finer one without rescanning the facts. Totals keep the
type of their column; use :func:`with_decimal_amounts` for those that would overflow a bigint.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata import schemas
from coinstrata.functions.market import LARGE_CAP, PRICE_VS_ATH_PLACES
from coinstrata.functions.numbers import to_scaled_units, safe_divide, to_wide_decimal

Filters = Mapping[str, Collection[object]]

TIER = "market_cap_category"
MEASURES = (
    "total_market_cap",
    "total_volume_24h",
    "avg_price_vs_ath",
    "top_coin",
    "avg_price_change_7d",
    "large_cap_dominance",
)
PARTIAL_SUM_COLUMNS = (
    "fact_count",
    "cap_sum",
    "volume_sum",
    "ath_units",
    "ath_count",
    "change_sum",
    "change_count",
    "large_cap_sum",
)


def evaluate(
    facts: DataFrame,
    measure_names: Sequence[str] = MEASURES,
    by: Sequence[str] = (),
    filters: Filters | None = None,
) -> DataFrame:
    """Compute the given measures over labelled facts, for each non-empty group of ``by``.

    ``filters`` maps a column to its allowed values; include ``None`` to allow nulls.
    """
    if unknown := set(measure_names) - set(MEASURES):
        raise ValueError(f"unknown measures: {', '.join(sorted(unknown))}")
    filters = dict(filters or {})
    if unknown := {*by, *filters} - set(facts.columns):
        raise ValueError(f"unknown columns: {', '.join(sorted(unknown))}")
    if "total_market_cap" not in measure_names:
        facts = with_decimal_amounts(facts, ["market_cap"])
    needs_large_caps = "large_cap_dominance" in measure_names
    tier_filter = (
        {TIER: filters.pop(TIER)} if needs_large_caps and TIER in filters else {}
    )
    in_scope = passes(tier_filter)
    facts = facts.filter(passes(filters) & (in_scope | (F.col(TIER) == LARGE_CAP)))

    if "top_coin" in measure_names:
        totals = roll_up_names(
            compute_partial_sums(facts, list(dict.fromkeys([*by, "name"])), in_scope),
            by,
        )
    else:
        totals = compute_partial_sums(facts, by, in_scope)
    if TIER in by:
        all_tiers_window = Window.partitionBy(
            *(column for column in by if column != TIER)
        )
        totals = totals.withColumn(
            "large_cap_sum", F.sum("large_cap_sum").over(all_tiers_window)
        )
    if by and tier_filter:
        totals = totals.filter(F.col("fact_count") > 0)
    return totals.select(*by, *map(measure, measure_names))


def sum_metrics(
    facts: DataFrame,
    by: Sequence[str] = (),
    filters: Filters | None = None,
    columns: Collection[str] = tuple(schemas.FACT_METRICS),
) -> DataFrame:
    """Sum each fact metric (its default aggregation), keeping the column names."""
    sums = [F.sum(column).alias(column) for column in columns]
    return facts.filter(passes(filters or {})).groupBy(*by).agg(*sums)


def with_decimal_amounts(
    facts: DataFrame, amount_columns: Sequence[str] = ("market_cap", "total_volume")
) -> DataFrame:
    """Cast the amount columns to decimal, so sums stay exact where a bigint would overflow.

    Partial sum columns are not cast, so apply this before aggregating the facts.
    """
    existing_columns = [name for name in amount_columns if name in facts.columns]
    return facts.withColumns(
        {name: to_wide_decimal(F.col(name)) for name in existing_columns}
    )


def passes(filters: Filters) -> Column:
    """Build a predicate matching rows with an allowed value in every filtered column."""
    return reduce(
        and_, (_matches_filter(*entry) for entry in filters.items()), F.lit(True)
    )


def compute_partial_sums(
    facts: DataFrame,
    by: Sequence[str],
    in_scope: Column | None = None,
    further: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``PARTIAL_SUM_COLUMNS`` per group, from facts or finer-grained partial sums.

    Out-of-scope facts contribute only to ``large_cap_sum``.
    """

    def apply_scope(column: Column) -> Column:
        return column if in_scope is None else F.when(in_scope, column)

    if set(PARTIAL_SUM_COLUMNS) <= set(facts.columns):
        scoped_sums = {
            name: apply_scope(F.col(name))
            for name in PARTIAL_SUM_COLUMNS
            if name != "large_cap_sum"
        }
        return roll_up(facts.withColumns(scoped_sums), by, *further)
    market_cap = F.col("market_cap")
    price_vs_ath = apply_scope(F.col("price_vs_ath_pct"))
    change_7d = apply_scope(F.col("price_change_pct_7d"))
    return facts.groupBy(*by).agg(
        F.count(apply_scope(F.lit(1))).alias("fact_count"),
        F.sum(apply_scope(market_cap)).alias("cap_sum"),
        F.sum(apply_scope(F.col("total_volume"))).alias("volume_sum"),
        F.sum(to_scaled_units(price_vs_ath, PRICE_VS_ATH_PLACES)).alias("ath_units"),
        F.count(price_vs_ath).alias("ath_count"),
        F.sum(change_7d).alias("change_sum"),
        F.count(change_7d).alias("change_count"),
        F.sum(F.when(F.col(TIER) == LARGE_CAP, market_cap)).alias("large_cap_sum"),
        *further,
    )


def roll_up(partial_sums: DataFrame, by: Sequence[str], *further: Column) -> DataFrame:
    """Aggregate partial sums to a coarser grain, with any extra aggregates in ``further``."""
    return partial_sums.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in PARTIAL_SUM_COLUMNS), *further
    )


def roll_up_names(
    sums_by_name: DataFrame, by: Sequence[str], *further: Column
) -> DataFrame:
    """Roll up per-name partial sums to ``by``, adding ``top_coin`` and ``top_coin_cap``."""
    top_coin_key = F.min(
        F.when(F.col("fact_count") > 0, market_cap_sort_key(F.col("cap_sum")))
    )
    return (
        roll_up(sums_by_name, by, top_coin_key.alias("_top"), *further)
        .withColumns(
            {"top_coin": F.col("_top.name"), "top_coin_cap": -F.col("_top.negated_cap")}
        )
        .drop("_top")
    )


def market_cap_sort_key(market_cap: Column) -> Column:
    """Build a key that sorts by market cap descending (nulls last), then by name."""
    return F.struct(
        market_cap.isNull().alias("is_unknown"),
        (-market_cap).alias("negated_cap"),
        "name",
    )


def measure(name: str) -> Column:
    """Build the expression for a measure from the partial sum columns."""
    match name:
        case "total_market_cap":
            value = F.col("cap_sum")
        case "total_volume_24h":
            value = F.col("volume_sum")
        case "avg_price_vs_ath":
            value = safe_divide(
                F.col("ath_units"), F.col("ath_count") * 10**PRICE_VS_ATH_PLACES
            )
        case "top_coin":
            value = F.col("top_coin")
        case "avg_price_change_7d":
            value = safe_divide(F.col("change_sum"), F.col("change_count"))
        case "large_cap_dominance":
            value = safe_divide(F.col("large_cap_sum"), F.col("cap_sum")) * 100
        case _:
            raise ValueError(f"unknown measure: {name}")
    return value.alias(name)


def _matches_filter(column: str, values: Collection[object]) -> Column:
    is_allowed = F.col(column).isin([value for value in values if value is not None])
    return is_allowed | F.col(column).isNull() if None in values else is_allowed

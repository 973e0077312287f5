"""Batch evaluation of all saved dashboard filters.

A selection filters on coin names, tiers, a date range and a weekend flag. A null filter matches all
rows, and an empty list or a reversed range matches none.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.calendar import is_weekend
from coinstrata.functions.market import LARGE_CAP
from coinstrata.operators.reuse import materialize
from coinstrata.operators.skew import join_skewed
from coinstrata.reporting.measures import (
    MEASURES,
    PARTIAL_SUM_COLUMNS,
    TIER,
    measure,
    roll_up,
    roll_up_names,
    compute_partial_sums,
)

_MIN_EPOCH_DAY = -(2**31)


def evaluate_selections(facts: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute the in-scope fact count and the six measures for every ``selection_id``."""
    in_scope = F.col("in_scope")
    scoped_sums = {
        name: F.when(in_scope, F.col(name))
        for name in PARTIAL_SUM_COLUMNS
        if name != "large_cap_sum"
    }
    partial_sums = partial_sums_by_selection(facts, selections).filter(
        in_scope | (F.col(TIER) == LARGE_CAP)
    )
    sums_by_name = roll_up(
        partial_sums.withColumns(scoped_sums), ["selection_id", "name"]
    )
    return selections.join(
        roll_up_names(sums_by_name, ["selection_id"]), "selection_id", "left"
    ).select(
        "selection_id",
        F.coalesce("fact_count", F.lit(0)).alias("fact_count"),
        *map(measure, MEASURES),
    )


def partial_sums_by_selection(facts: DataFrame, selections: DataFrame) -> DataFrame:
    """Return partial sums for each selection's names and dates; ``in_scope`` flags its tiers.

    The selections' date bounds split the calendar into intervals that each selection either fully
    includes or excludes. Facts are pre-aggregated by name, tier, interval and weekend flag, then
    joined to the selections: on name if the selection lists names, and on interval otherwise.
    """
    interval_starts = _get_interval_starts(selections)
    date = F.col("ingestion_date")
    date_keys = {
        "span": _find_interval_start(F.unix_date(date), interval_starts),
        "on_weekend": is_weekend(date),
    }
    partial_sums = materialize(
        compute_partial_sums(facts.withColumns(date_keys), ["name", TIER, *date_keys])
    )

    by_name = selections.withColumn("name", F.explode(F.array_distinct("coin_names")))
    by_interval = (
        selections.filter(F.col("coin_names").isNull())
        .withColumn("span", F.explode(F.lit(interval_starts)))
        .filter(_is_interval_selected())
    )
    name_matches = join_skewed(
        partial_sums, by_name.drop("coin_names"), "name", ["span"]
    )
    interval_matches = join_skewed(
        partial_sums, by_interval.drop("coin_names"), "span", ["name"]
    )
    in_scope = F.col("tiers").isNull() | F.array_contains(
        "tiers", F.col(TIER)
    ).eqNullSafe(True)
    return (
        name_matches.filter(_is_interval_selected())
        .unionByName(interval_matches)
        .filter(
            F.col("is_weekend").isNull() | (F.col("is_weekend") == F.col("on_weekend"))
        )
        .select(
            "selection_id",
            "name",
            TIER,
            in_scope.alias("in_scope"),
            *PARTIAL_SUM_COLUMNS,
        )
    )


def _get_interval_starts(selections: DataFrame) -> list[int]:
    """Collect each ``date_from`` and the day after each ``date_to`` as sorted epoch days.

    The result is bounded by the number of calendar days, so it is safe to collect.
    """
    boundaries = F.array_compact(
        F.array(F.unix_date("date_from"), F.unix_date("date_to") + 1)
    )
    start_rows = selections.select(F.explode(boundaries)).distinct().collect()
    return [_MIN_EPOCH_DAY, *sorted(row[0] for row in start_rows)]


def _find_interval_start(day: Column, starts: Sequence[int]) -> Column:
    """Binary search the ascending ``starts`` for the last one on or before ``day``."""
    if len(starts) == 1:
        return F.lit(starts[0])
    mid = len(starts) // 2
    left = _find_interval_start(day, starts[:mid])
    right = _find_interval_start(day, starts[mid:])
    return F.when(day < starts[mid], left).otherwise(right)


def _is_interval_selected() -> Column:
    interval_start = F.col("span")
    unbounded = F.lit(True)
    meets_lower_bound = F.coalesce(
        interval_start >= F.unix_date("date_from"), unbounded
    )
    return meets_lower_bound & F.coalesce(
        interval_start <= F.unix_date("date_to"), unbounded
    )

"""Measures broken down by calendar period and tier, with supporting metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.functions.market import market_cap_category
from coinstrata.layers.silver import CHANGE_7D
from coinstrata.reporting.measures import (
    MEASURES,
    PARTIAL_SUM_COLUMNS,
    TIER,
    evaluate,
    measure,
    roll_up,
    roll_up_names,
    market_cap_sort_key,
    sum_metrics,
    compute_partial_sums,
)
from coinstrata.reporting.star import label_snapshots

# Date format of the period label at each level of the calendar hierarchy.
PERIOD_PATTERNS = {
    "all": "'all'",
    "year": "yyyy",
    "quarter": "yyyy-'Q'Q",
    "month": "yyyy-MM",
    "day": "yyyy-MM-dd",
}
_PERIOD = ["period_level", "period_start"]
_DAYS_OF_MONTH = range(31)


def calendar_rollup(facts: DataFrame) -> DataFrame:
    """Compute the coin count and all six measures for every period, from all time down to the day.

    Avoids grouping by day together with coin or name, which would create nearly one group per fact.
    Daily totals are summed across names, and daily top coins come from the monthly aggregation.
    """
    level = F.col("period_level")
    start = F.col("period_start")
    rollup_periods = F.array(
        *(_period(name, start) for name in PERIOD_PATTERNS if name != "day")
    )
    periods = F.when(level == "month", rollup_periods).otherwise(
        F.array(_period("day", start))
    )
    partial_sums = _aggregate_by_day_and_name_month(facts)
    per_name = roll_up(
        partial_sums.select(*partial_sums.drop(*_PERIOD).columns, F.inline(periods)),
        ["name", *_PERIOD],
        F.sum(
            F.coalesce(
                *(
                    F.when(level == name, F.col(f"{name}_coins"))
                    for name in PERIOD_PATTERNS
                )
            )
        ).alias("coins"),
        F.first(F.when(level == "month", F.col("days"))).alias("days"),
    )
    listed_bitmask = F.col("days.listed")
    daily_market_caps = F.col("days.caps")
    daily_top_coins = [
        F.min(
            F.when(
                F.getbit(listed_bitmask, F.lit(day)) == 1,
                market_cap_sort_key(daily_market_caps[day]),
            )
        )["name"]
        for day in _DAYS_OF_MONTH
    ]
    per_period = roll_up_names(
        per_name,
        _PERIOD,
        F.sum("coins").alias("coins"),
        F.array(*daily_top_coins).alias("leaders"),
    )
    month_window = Window.partitionBy(F.trunc(start, "month"))
    top_coins_by_day = F.max(F.when(level == "month", F.col("leaders"))).over(
        month_window
    )
    top_coin = F.when(level == "day", top_coins_by_day[_day_of_month(start)]).otherwise(
        F.col("top_coin")
    )
    return per_period.withColumn("top_coin", top_coin).select(
        "period_level", _period_name(), "coins", *map(measure, MEASURES)
    )


def closing_market_cap(snapshots: DataFrame) -> DataFrame:
    """Return the coin count and market cap on the last loaded date of each period.

    Market cap is a point-in-time value. Coins absent on that date are not carried forward.
    """
    date = F.col("closing_date")
    per_date = snapshots.groupBy(F.col("ingestion_date").alias("closing_date")).agg(
        F.count("*").alias("closing_coins"),
        F.sum("market_cap").alias("closing_market_cap"),
    )
    periods = F.array(*(_period(level, date) for level in PERIOD_PATTERNS))
    return (
        per_date.select(F.struct("*").alias("closing"), F.inline(periods))
        .groupBy("period_level", "period_start")
        .agg(F.max("closing").alias("closing"))
        .select("period_level", _period_name(), "closing.*")
    )


def restated_market_cap(snapshots: DataFrame) -> DataFrame:
    """Return daily market cap by current (as-is) tier and by historical (as-was) tier."""
    market_cap = F.col("market_cap")
    facts = label_snapshots(
        snapshots.withColumn("own_tier", market_cap_category(market_cap))
    )
    tier_transitions = facts.groupBy("ingestion_date", TIER, "own_tier").agg(
        F.sum(market_cap).alias("market_cap")
    )
    tier = F.col("_tier")
    return (
        tier_transitions.withColumn(
            "_tier", F.explode(F.array_distinct(F.array(TIER, "own_tier")))
        )
        .groupBy("ingestion_date", "_tier")
        .agg(
            F.sum(F.when(tier == F.col(TIER), market_cap)).alias("total_market_cap"),
            F.sum(F.when(tier == F.col("own_tier"), market_cap)).alias(
                "total_market_cap_as_was"
            ),
        )
        .withColumnRenamed("_tier", TIER)
    )


def weekly_volume(facts: DataFrame) -> DataFrame:
    """Return weekly trading volume and the number of loaded days, split by weekday and weekend."""
    group_keys = ["year", "week_of_year", "is_weekend"]
    daily_sums = compute_partial_sums(facts, [*group_keys, "ingestion_date"])
    weekly_sums = roll_up(daily_sums, group_keys, F.count("*").alias("loaded_days"))
    return weekly_sums.select(*group_keys, measure("total_volume_24h"), "loaded_days")


def monthly_price_vs_ath(facts: DataFrame) -> DataFrame:
    """Return the mean price vs. all-time high and its non-null count per month and tier."""
    group_keys = ["year", "month", TIER]
    monthly_sums = compute_partial_sums(facts, group_keys).filter(
        F.col("ath_count") > 0
    )
    return monthly_sums.select(
        *group_keys,
        measure("avg_price_vs_ath"),
        F.col("ath_count").alias("valued_facts"),
    )


def monthly_change_7d(snapshots: DataFrame) -> DataFrame:
    """Return the mean 7-day change per month and tier, with and without silver's imputed zeros."""
    facts = label_snapshots(snapshots.withColumn("reported", F.col(CHANGE_7D)))
    return facts.groupBy("year", "month", TIER).agg(
        F.avg("price_change_pct_7d").alias("avg_price_change_7d"),
        F.avg("reported").alias("avg_reported_change_7d"),
        F.count_if(F.col("reported").isNull()).alias("filled_facts"),
    )


def daily_top_coin(facts: DataFrame) -> DataFrame:
    """Return the top coin and its market cap per date and tier."""
    group_keys = ["ingestion_date", TIER]
    top_coins = roll_up_names(
        compute_partial_sums(facts, [*group_keys, "name"]), group_keys
    )
    return top_coins.select(
        *group_keys, "top_coin", F.col("top_coin_cap").alias("total_market_cap")
    )


def daily_large_cap_dominance(facts: DataFrame) -> DataFrame:
    """Return large cap dominance per date, with its numerator and denominator."""
    return compute_partial_sums(facts, ["ingestion_date"]).select(
        "ingestion_date",
        F.col("large_cap_sum").cast("long").alias("large_cap_market_cap"),
        measure("total_market_cap"),
        measure("large_cap_dominance"),
    )


def monthly_large_cap_dominance(facts: DataFrame) -> DataFrame:
    """Return large cap dominance per month and tier. The measure overrides the tier filter."""
    return evaluate(
        facts, ["total_market_cap", "large_cap_dominance"], ["year", "month", TIER]
    )


def quarterly_metrics(facts: DataFrame) -> DataFrame:
    """Sum each fact metric per quarter and tier."""
    return sum_metrics(facts, ["year", "quarter", TIER])


def _aggregate_by_day_and_name_month(facts: DataFrame) -> DataFrame:
    """Compute partial sums per day (with a null name) and per name and month.

    ``<level>_coins`` counts only a coin's latest fact in each period, so it sums to an exact
    distinct count. ``days`` holds a bitmask of ``listed`` days and daily market caps in ``caps``.
    """
    date, day = F.col("ingestion_date"), F.col("_day")
    date_desc_window = Window.partitionBy("coin_id").orderBy(date.desc())
    is_latest = F.row_number().over(date_desc_window) == 1
    next_date = F.lag(date).over(date_desc_window)
    last_in_period_flags = {
        f"{level}_coins": F.col("_is_newest")
        | ~_period_start(level, date).eqNullSafe(_period_start(level, F.col("_later")))
        for level in PERIOD_PATTERNS
    }
    period_facts = (
        facts.withColumns(
            {"_is_newest": is_latest, "_later": next_date, "_day": _day_of_month(date)}
        )
        .withColumns(last_in_period_flags)
        .select("*", F.inline(F.array(_period("day", date), _period("month", date))))
        .withColumn("name", F.when(F.col("period_level") == "month", F.col("name")))
    )
    daily_market_caps = [
        F.sum(F.when(day == index, F.col("market_cap"))) for index in _DAYS_OF_MONTH
    ]
    listed_bitmask = F.bit_or(F.expr("shiftleft(1, _day)"))
    days = F.struct(
        listed_bitmask.alias("listed"), F.array(*daily_market_caps).alias("caps")
    ).alias("days")
    coin_counts = [F.count_if(name).alias(name) for name in last_in_period_flags]
    return compute_partial_sums(
        period_facts, ["name", *_PERIOD], further=[*coin_counts, days]
    )


def _day_of_month(date: Column) -> Column:
    """Return the zero-based day of the month. Null dates map to day 0 of their own null month."""
    return F.coalesce(F.dayofmonth(date) - 1, F.lit(0))


def _period_name() -> Column:
    labels = [
        F.when(F.col("period_level") == level, F.date_format("period_start", pattern))
        for level, pattern in PERIOD_PATTERNS.items()
    ]
    return F.coalesce(*labels).alias("period")


def _period(level: str, date: Column) -> Column:
    start = _period_start(level, date)
    return F.struct(F.lit(level).alias("period_level"), start.alias("period_start"))


def _period_start(level: str, date: Column) -> Column:
    if level == "all":
        return F.date_from_unix_date(F.lit(0))
    return date if level == "day" else F.trunc(date, level)

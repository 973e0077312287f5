"""The star schema, and the labelled facts that every measure is evaluated over.

A labelled fact is denormalized with its calendar attributes and its coin's *current* attributes.
Reports therefore restate history: all of a coin's facts fall under its current name and tier.

Reports that need no date use *coin totals* instead, which add attributes per coin, not per fact.
"""

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinstrata.functions.calendar import calendar_attributes
from coinstrata.functions.market import LARGE_CAP
from coinstrata.layers import gold, silver
from coinstrata.reporting.measures import (
    TIER,
    compute_partial_sums,
    with_decimal_amounts,
)
from coinstrata.sources.lake import Lake


@dataclass(frozen=True)
class Star:
    """The fact table and its two dimensions."""

    facts: DataFrame
    coins: DataFrame
    dates: DataFrame

    @classmethod
    def stored(cls, lake: Lake, dates: Collection[dt.date] | None = None) -> "Star":
        """Read the current gold tables, optionally limiting the facts to ``dates``.

        Facts are read first and written last, so a concurrent load cannot cause orphaned facts.
        """
        return cls(
            lake.fact_prices.read(dates), lake.dim_coin.read(), lake.dim_date.read()
        )

    @classmethod
    def from_bronze(
        cls, bronze: DataFrame, columns: Collection[str] | None = None
    ) -> "Star":
        """Build the gold tables on demand from bronze history, deduplicating only once.

        If ``columns`` is given, the other bronze columns are not read and are set to null.
        """
        silver_df = silver.enrich_snapshots(
            silver.build_shared_snapshots(bronze, columns or bronze.columns)
        )
        dates = gold.build_dim_date(silver_df)
        return cls(
            gold.build_facts(silver_df, dates), gold.build_dim_coin(silver_df), dates
        )

    def labelled(self) -> DataFrame:
        """Left join the facts to both dimensions; unmatched attributes are null."""
        return self._joined("left")

    def coin_totals(self, wide: bool = False) -> DataFrame:
        """Return each coin's partial sums, name and tier; ``wide`` sums amounts as decimals."""
        facts = with_decimal_amounts(self.facts) if wide else self.facts
        partial_sums = compute_partial_sums(
            facts.withColumn(TIER, F.lit(None)), ["coin_id"]
        )
        coin_attributes = self.coins.select("coin_id", "name", TIER)
        return _with_large_cap_sum(
            partial_sums.join(coin_attributes, "coin_id", "left")
        )

    def matched(self) -> DataFrame:
        """Return the labelled facts that have a match in both dimensions."""
        return self._joined("inner")

    def checked(self) -> DataFrame:
        """Return the labelled facts with ``is_orphan`` flagging a missing coin or date row."""
        match_flag = F.lit(True)
        flagged = Star(
            self.facts,
            self.coins.withColumn("_has_coin", match_flag),
            self.dates.withColumn("_has_date", match_flag),
        )
        is_orphan = F.col("_has_coin").isNull() | F.col("_has_date").isNull()
        return (
            flagged.labelled()
            .withColumn("is_orphan", is_orphan)
            .drop("_has_coin", "_has_date")
        )

    def orphans(self) -> DataFrame:
        """Return the facts whose coin or date dimension row is missing."""
        return self.checked().filter("is_orphan").select(*self.facts.columns)

    def _joined(self, how: str) -> DataFrame:
        # Broadcast the small date dimension. Coins are unbounded, so Spark picks that join by size.
        dim_date = F.broadcast(self.dates.drop("ingestion_date"))
        return self.facts.join(dim_date, "date_id", how).join(
            self.coins, "coin_id", how
        )


def label_snapshots(snapshots: DataFrame) -> DataFrame:
    """Build labelled facts directly from snapshots, in one pass and without building dimensions.

    Extra columns in ``snapshots`` are preserved. Spark prunes unused columns, so a report that
    needs no coin attribute does not shuffle by coin.
    """
    latest_window = (
        Window.partitionBy("coin_id")
        .orderBy(F.desc("ingestion_date"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    current_attrs = {
        name: F.first(name).over(latest_window) for name in gold.COIN_ATTRIBUTES
    }
    facts = gold.with_gold_names(silver.enrich_snapshots(snapshots))
    return facts.withColumns(current_attrs).withColumns(
        calendar_attributes(F.col("ingestion_date"))
    )


def aggregate_snapshots_by_coin(snapshots: DataFrame, wide: bool = False) -> DataFrame:
    """Compute each coin's totals and current name and tier from snapshots in one aggregation."""
    facts = gold.with_gold_names(silver.clean_quotes(snapshots))
    current_attrs = [
        F.max_by(column, "ingestion_date").alias(column) for column in ("name", TIER)
    ]
    partial_sums = compute_partial_sums(
        with_decimal_amounts(facts) if wide else facts,
        ["coin_id"],
        further=current_attrs,
    )
    return _with_large_cap_sum(partial_sums)


def _with_large_cap_sum(coins: DataFrame) -> DataFrame:
    return coins.withColumn(
        "large_cap_sum", F.when(F.col(TIER) == LARGE_CAP, F.col("cap_sum"))
    )

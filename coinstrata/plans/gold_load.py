"""Gold load jobs. Dimensions are written before facts, so an interrupted run leaves no orphans."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from coinstrata.layers import gold
from coinstrata.operators.dates import create_dates_df, distinct_dates
from coinstrata.operators.reuse import materialize
from coinstrata.plans.incremental import LoadReport, log_load_report, find_missing_dates
from coinstrata.reporting.star import Star
from coinstrata.sources.lake import Lake
from coinstrata.sources.tables import Table


class IntegrityError(RuntimeError):
    """Raised when stored facts have no matching dimension row."""


def load_gold(lake: Lake, reread_history: bool = False) -> list[LoadReport]:
    """Run :func:`store_gold`, then check the referential integrity of the facts it wrote."""
    reports = store_gold(lake, reread_history)
    if dates := reports[-1].dates_written:
        check_referential_integrity(lake, dates)
    return reports


def store_gold(lake: Lake, reread_history: bool = False) -> list[LoadReport]:
    """Overwrite both dimensions to reflect all of silver, then write facts for stale dates.

    If this job built the coin dimension from the same silver table, it is updated incrementally,
    so a daily run reads one day of silver instead of its full history. Otherwise, or if
    ``reread_history`` is set, it is fully rebuilt from silver.
    """
    stale_dates = find_stale_dates(lake)
    silver_state = lake.silver.state()
    dim_coin_df = _refresh_dim_coin(
        lake, None if reread_history else lake.dim_coin.built_from()
    )
    dim_date_df = gold.build_dim_date(create_dates_df(lake.spark, lake.silver.dates()))
    return [
        overwrite_dimension("dim_coin", lake.dim_coin, dim_coin_df, silver_state),
        overwrite_dimension("dim_date", lake.dim_date, dim_date_df, silver_state),
        _write_facts(lake, stale_dates, silver_state),
    ]


def find_stale_dates(lake: Lake) -> list[dt.date]:
    """Return silver dates that are missing from the fact table or changed since its last load.

    A date whose rows all lack an id produces no facts, so it is stale only until first processed.
    """
    missing_dates = set(find_missing_dates(lake.silver, lake.fact_prices))
    if (loaded_state := lake.fact_prices.built_from()) is None:
        return sorted(missing_dates)
    stale_dates = lake.silver.dates_changed_since(loaded_state)
    if attempted_dates := missing_dates - stale_dates:
        stale_dates |= distinct_dates(
            gold.with_gold_names(lake.silver.read(attempted_dates))
        )
    return sorted(stale_dates)


def overwrite_dimension(
    table_name: str, table: Table, df: DataFrame, source_state: str | None = None
) -> LoadReport:
    """Overwrite a dimension table, replacing both its data and its schema."""
    rows_written = table.overwrite(df, built_from=source_state)
    return log_load_report(LoadReport(table_name, rows_written, rows_written))


def upsert_dim_coin(lake: Lake, updates_df: DataFrame) -> DataFrame:
    """Upsert ``updates_df`` into the coin dimension and return each coin's ``merge_action``."""
    merged_df = materialize(gold.merge_coins(lake.dim_coin.read(), updates_df))
    overwrite_dimension("dim_coin", lake.dim_coin, merged_df.drop("merge_action"))
    return merged_df.select("coin_id", "merge_action")


def invalidate_dim_coin(lake: Lake) -> None:
    """Force the next load to rebuild the coin dimension. Call before deleting rows from silver."""
    if lake.dim_coin.built_from() is not None:
        lake.dim_coin.overwrite(lake.dim_coin.read())


def check_referential_integrity(lake: Lake, dates: Collection[dt.date]) -> None:
    """Raise :class:`IntegrityError` if a stored fact for ``dates`` has no matching coin or date."""
    assert_no_orphans(Star.stored(lake, dates).orphans().count())


def assert_no_orphans(orphan_count: int) -> None:
    """Raise :class:`IntegrityError` if there are any orphan facts."""
    if orphan_count:
        raise IntegrityError(
            f"{orphan_count} facts have no row in dim_coin or dim_date"
        )


def _refresh_dim_coin(lake: Lake, loaded_state: str | None) -> DataFrame:
    """Return the up-to-date coin dimension, given the silver state it was last built from.

    Only dates from the earliest changed date onward are read. A coin that appears in that range
    has its latest row there, and every other coin keeps its stored row.
    """
    silver_dates = lake.silver.dates()
    changed_dates = (
        silver_dates
        if loaded_state is None
        else lake.silver.dates_changed_since(loaded_state)
    )
    start_date = min(changed_dates, default=dt.date.max)
    dates_to_read = {date for date in silver_dates if date >= start_date}
    if silver_dates and not dates_to_read:
        return lake.dim_coin.read()
    updates_df = gold.build_dim_coin(lake.silver.read(dates_to_read))
    if dates_to_read == silver_dates:
        return updates_df
    return gold.merge_coins(lake.dim_coin.read(), updates_df).drop("merge_action")


def _write_facts(lake: Lake, dates: list[dt.date], silver_state: str) -> LoadReport:
    if not dates:
        return log_load_report(LoadReport("fact_prices"))
    table = lake.fact_prices
    read_metrics = Observation()
    write = table.append if table.dates().isdisjoint(dates) else table.replace_dates
    silver_df = lake.silver.read(dates).observe(
        read_metrics, F.count("*").alias("rows")
    )
    facts_df = gold.build_facts(silver_df, lake.dim_date.read())
    # Each silver file already holds a single date, so the facts can be written without a shuffle.
    rows_written = write(facts_df, built_from=silver_state, rebalance=False)
    return log_load_report(
        LoadReport("fact_prices", read_metrics.get["rows"], rows_written, dates)
    )

"""Tests for serving reports and publishing catalog tables from a stored lake."""

import shutil
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from coinstrata import schemas
from coinstrata.catalog import QUERIES
from coinstrata.plans import publish
from coinstrata.plans.refresh import apply_corrections, load_delivery
from coinstrata.quality.progress import reconcile
from coinstrata.reporting.serving import REPORTS, serve_report
from coinstrata.sources.lake import Lake
from tests.builders import BILLION, day, make_df, make_quote, two_day_market, write_rows
from tests.compare import assert_rows


@pytest.fixture(scope="module")
def only_gold(spark, tmp_path_factory):
    """Create a data directory and a lake of the same rows inside it, with bronze and silver deleted."""
    data_dir = tmp_path_factory.mktemp("served")
    write_rows(data_dir / "bronze_prices.parquet", two_day_market())
    load_delivery(Lake(spark, str(data_dir)), make_df(spark, two_day_market()))
    for layer in ("bronze", "silver"):
        shutil.rmtree(data_dir / layer)
    return str(data_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_report_from_lake_matches_query_on_data_dir(spark, only_gold, name):
    assert_rows(serve_report(spark, only_gold, name), QUERIES[name](spark, only_gold))


def test_overview_handles_filtered_and_empty_selections(spark, only_gold):
    selections = [
        {"selection_id": 1, "tiers": ["Mid Cap"], "date_to": day(0)},
        {"selection_id": 2, "coin_names": []},
    ]
    overview_df = serve_report(
        spark,
        only_gold,
        "overview_by_selection",
        make_df(spark, selections, schemas.SELECTION),
    )
    expected = [
        (1, "ath_by_coin", "Alpha Prime", 50.0),
        (1, "market_cap_by_tier", "Mid Cap", 11.0 * BILLION),
        (1, "market_cap_card", None, 11.0 * BILLION),
        (1, "top_coin_card", "Alpha Prime", 10.0 * BILLION),
        (2, "market_cap_card", None, None),
        (2, "top_coin_card", None, None),
    ]
    assert_rows(overview_df, expected, ordered=True)


def test_published_tables_match_gold_after_loads_failures_and_corrections(
    spark, lake, monkeypatch
):
    database = f"test_{uuid.uuid4().hex}"

    def publish_and_compare():
        fact_result = publish.publish_gold(lake, database)[-1]
        for name in ("dim_coin", "dim_date", "fact_prices"):
            stored_df = lake.layer_tables()[name].read()
            catalog_df = spark.table(f"{database}.{name}")
            location_df = spark.sql(f"DESCRIBE EXTENDED {database}.{name}").filter(
                "col_name='Location'"
            )
            assert_rows(catalog_df.select(stored_df.columns), stored_df)
            assert_rows(
                spark.read.parquet(location_df.first()[1]).select(stored_df.columns),
                stored_df,
            )
        return fact_result.dates_written

    def fail_write(*args):
        raise OSError("machine lost")

    load_delivery(lake, make_df(spark, [make_quote("a", 1, name="Old")]))
    assert publish_and_compare() == [day(1)]
    load_delivery(
        lake, make_df(spark, [make_quote("b", 0), make_quote("a", 2, name="New")])
    )
    assert publish_and_compare() == [day(0), day(2)]
    assert publish_and_compare() == []
    assert len(list(Path(lake.root, "published", "fact_prices").iterdir())) == 1

    load_delivery(lake, make_df(spark, [make_quote("a", 3)]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="machine lost"):
        patch.setattr(publish, "write_file", fail_write)
        publish.publish_gold(lake, database)
    publish_and_compare()
    apply_corrections(lake, make_df(spark, [make_quote("a", 1, 9, market_cap=5)]))
    publish_and_compare()


def test_reconciliation_detects_change_in_any_shared_column(spark, lake):
    changes = [
        ("silver", name) for name in schemas.SILVER.names if name != "ingestion_date"
    ]
    changes += [
        ("fact_prices", name) for name in ["coin_id", "date_id", *schemas.FACT_METRICS]
    ]
    load_delivery(
        lake,
        make_df(
            spark, [make_quote("a", n, market_cap=0) for n in range(-2, len(changes))]
        ),
    )

    def build_modified_column(name, dtype):
        """Return an expression that changes the value; numeric nulls become 0, which a naive checksum misses."""
        if dtype in ("string", "timestamp"):
            return F.lit("2000-01-01").cast(dtype)
        return F.coalesce(F.col(name) + 1, F.lit(0))

    for layer in ("silver", "fact_prices"):
        table = lake.layer_tables()[layer]
        df, dtypes = table.read(), dict(table.read().dtypes)
        modified_cols = {
            name: F.when(
                F.col("ingestion_date") == day(day_offset),
                build_modified_column(name, dtypes[name]),
            )
            for day_offset, (target_layer, name) in enumerate(changes)
            if target_layer == layer
        }
        table.replace_dates(
            df.withColumns({n: F.coalesce(v, n) for n, v in modified_cols.items()})
        )
    swapped_cols = {"current_price": F.lit(0.0), "market_cap": F.lit(None).cast("long")}
    lake.fact_prices.replace_dates(
        lake.fact_prices.read([day(-1)]).withColumns(swapped_cols)
    )

    results = {row.ingestion_date: row for row in reconcile(lake).collect()}
    assert (results[day(-2)].silver_state, results[day(-2)].gold_state) == (
        "agrees",
        "agrees",
    )
    assert (results[day(-1)].silver_state, results[day(-1)].gold_state) == (
        "agrees",
        "differs",
    )
    for day_offset, (layer, name) in enumerate(changes):
        state = results[day(day_offset)][
            "silver_state" if layer == "silver" else "gold_state"
        ]
        assert state == "differs", (layer, name)

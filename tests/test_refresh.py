"""Test the load jobs: idempotency, failure recovery, late-arriving data and corrections."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from coinstrata import schemas
from coinstrata.layers.gold import build_dim_coin, dim_coin_from_bronze
from coinstrata.layers.silver import with_merge_action
from coinstrata.plans.bronze_load import append_delivery
from coinstrata.plans.gold_load import (
    IntegrityError,
    check_referential_integrity,
    find_stale_dates,
    upsert_dim_coin,
)
from coinstrata.plans.outcomes import audit_loads
from coinstrata.plans.refresh import (
    backfill,
    refresh_downstream_layers,
    apply_corrections,
    load_delivery,
    refresh,
)
from coinstrata.plans.silver_load import load_silver, upsert_silver
from coinstrata.reporting.star import Star
from coinstrata.sources.lake import Lake
from tests.builders import (
    coin,
    day,
    make_df,
    make_quote,
    make_response,
    two_day_market,
    write_rows,
)
from tests.compare import assert_rows


def collect_tables(lake):
    return {name: table.read().collect() for name, table in lake.layer_tables().items()}


def assert_same_tables(actual, expected):
    for name, rows in expected.items():
        assert_rows(actual[name], rows)


def rows_written_by_table(loads):
    return {load.table: load.rows_written for load in loads}


@pytest.fixture(scope="module")
def loaded_at_once(spark, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("at_once")))
    load_delivery(lake, make_df(spark, two_day_market()))
    return collect_tables(lake)


def test_daily_refresh_reports_row_counts_and_is_idempotent(spark, lake, tmp_path):
    payload = [
        coin("a", market_cap=30),
        coin("a", market_cap=30),
        coin(None, market_cap=10),
    ]
    landing_dir = tmp_path / "landing"
    write_rows(
        landing_dir / "run.parquet",
        [make_response(1, payload), make_response(2, "[]")],
        schemas.RESPONSE,
    )

    report = refresh(spark, str(landing_dir), lake.root)
    expected_counts = {
        "bronze": 3,
        "silver": 2,
        "dim_coin": 1,
        "dim_date": 1,
        "fact_prices": 1,
    }
    assert rows_written_by_table(report.loads) == expected_counts
    assert {
        layer: rows[0][0] for layer, rows in report.audits.items()
    } == dict.fromkeys(["bronze", "silver", "gold"], day(0))
    assert_rows(
        lake.fact_prices.read().select("coin_id", "market_dominance_pct"), [("a", 75.0)]
    )

    tables_before = collect_tables(lake)
    rerun_report = refresh(spark, str(landing_dir), lake.root)
    assert rows_written_by_table(rerun_report.loads) == expected_counts | {
        "bronze": 0,
        "silver": 0,
        "fact_prices": 0,
    }
    assert_same_tables(collect_tables(lake), tables_before)


def test_first_run_without_valid_responses_loads_nothing(spark, lake, tmp_path):
    write_rows(
        tmp_path / "landing" / "run.parquet", [make_response(1, None)], schemas.RESPONSE
    )
    report = refresh(spark, str(tmp_path / "landing"), lake.root)
    assert {load.status for load in report.loads} == {"UP_TO_DATE"}
    assert report.loads[0].rejected_responses == {"malformed": 1}


@pytest.mark.parametrize("days", [(0, 1), (1, 0)])
def test_incremental_loads_in_any_order_match_full_load(
    spark, lake, loaded_at_once, days
):
    for day_offset in days:
        rows = [
            row for row in two_day_market() if row["ingestion_date"] == day(day_offset)
        ]
        load_delivery(lake, make_df(spark, rows))
    assert_same_tables(collect_tables(lake), loaded_at_once)


@pytest.mark.parametrize("failing", ["silver", "dim_coin", "dim_date", "fact_prices"])
def test_restart_completes_failed_run(spark, lake, loaded_at_once, failing):
    def fail_write(*args, **kwargs):
        raise OSError("disk full")

    tables = lake.layer_tables()
    tables[failing].append = tables[failing].overwrite = fail_write
    with pytest.raises(OSError, match="disk full"):
        load_delivery(lake, make_df(spark, two_day_market()))

    table_names = list(tables)
    assert [name for name in table_names if tables[name].exists()] == table_names[
        : table_names.index(failing)
    ]
    reopened_lake = Lake(spark, lake.root)
    refresh_downstream_layers(reopened_lake)
    assert_same_tables(collect_tables(reopened_lake), loaded_at_once)


def test_every_layer_skips_rows_for_already_loaded_dates(spark, lake):
    append_delivery(lake, make_df(spark, [make_quote("a", 0), make_quote("a", 0)]))
    silver_report = load_silver(lake)
    assert (
        silver_report.rows_read,
        silver_report.rows_dropped,
        silver_report.rows_written,
    ) == (2, 1, 1)

    bronze_report = append_delivery(lake, make_df(spark, [make_quote("late", 0)]))
    assert (bronze_report.status, bronze_report.dates_skipped) == (
        "UP_TO_DATE",
        [day(0)],
    )
    lake.bronze.append(make_df(spark, [make_quote("forced", 0)]))
    assert load_silver(lake).status == "UP_TO_DATE"
    assert_rows(lake.silver.read().select("id"), [("a",)])


def test_backfill_fills_gaps_and_keeps_newer_attributes(spark, lake):
    load_delivery(lake, make_df(spark, [make_quote("a", 5, name="New")]))
    backfill(
        lake,
        make_df(
            spark,
            [
                make_quote("a", 2, name="Old"),
                make_quote("gone", 2),
                make_quote("next", 6),
            ],
        ),
    )
    assert_rows(
        lake.dim_coin.read().select("coin_id", "name"), [("a", "New"), ("gone", None)]
    )
    assert lake.fact_prices.dates() == {day(2), day(5)}


def test_correction_rewrites_affected_partitions_in_silver_and_gold(spark, lake):
    existing_rows = [
        make_quote(c, n, market_cap=10, name="stored") for c in "abc" for n in (0, 1)
    ]
    load_delivery(lake, make_df(spark, existing_rows))
    untouched_files = lake.silver.read([day(0)]).inputFiles()
    before_df = lake.silver.read([day(1)])
    hours = {"a": 7, "b": 6, "c": 5, "d": 5}
    corrections_df = make_df(
        spark, [make_quote(c, 1, hours[c], market_cap=40, name="late") for c in hours]
    )

    apply_corrections(lake, corrections_df)
    merged_df = with_merge_action(lake.silver.read([day(1)]), before_df)
    assert_rows(
        merged_df.select("id", "merge_action"),
        [("a", "updated"), ("b", "kept"), ("c", "kept"), ("d", "inserted")],
    )
    assert_rows(
        Star.stored(lake, [day(1)])
        .labelled()
        .select("coin_id", "name", "market_dominance_pct"),
        [
            ("a", "late", 40.0),
            ("b", "stored", 10.0),
            ("c", "stored", 10.0),
            ("d", "late", 40.0),
        ],
    )
    assert lake.silver.read([day(0)]).inputFiles() == untouched_files

    corrected_tables = collect_tables(lake)
    apply_corrections(lake, corrections_df)
    assert_same_tables(collect_tables(lake), corrected_tables)


def test_refresh_propagates_interrupted_correction_from_silver_to_gold(spark, lake):
    load_delivery(
        lake,
        make_df(
            spark, [make_quote("a", 0, market_cap=1), make_quote("a", 1, market_cap=1)]
        ),
    )
    upsert_silver(lake, make_df(spark, [make_quote("a", 0, hour=9, market_cap=2)]))
    assert refresh_downstream_layers(lake)[-1].dates_written == [day(0)]
    assert_rows(lake.fact_prices.read().select("market_cap"), [(1,), (2,)])
    assert refresh_downstream_layers(lake)[-1].status == "UP_TO_DATE"


def test_correction_does_not_skip_pending_bronze_rows(spark, lake):
    append_delivery(lake, make_df(spark, [make_quote("waiting", 0)]))
    apply_corrections(lake, make_df(spark, [make_quote("late", 0)]))
    assert_rows(lake.fact_prices.read().select("coin_id"), [("waiting",), ("late",)])


def test_daily_load_does_not_read_earlier_partitions(spark, lake, tmp_path):
    load_delivery(
        lake,
        make_df(
            spark, [make_quote("gone", 0, name="Gone"), make_quote("a", 0, name="Old")]
        ),
    )
    original_contents = {
        file: file.read_bytes()
        for file in tmp_path.rglob(f"ingestion_date={day(0)}/*.parquet")
    }
    for file in original_contents:
        file.write_bytes(b"unreadable for the length of this test")
    load_delivery(lake, make_df(spark, [make_quote("a", 1)]))

    for file, content in original_contents.items():
        file.write_bytes(content)
    assert_rows(lake.dim_coin.read(), build_dim_coin(lake.silver.read()))


@pytest.mark.parametrize("reread_history", [False, True])
def test_externally_overwritten_dim_coin_is_rebuilt(spark, lake, reread_history):
    load_delivery(lake, make_df(spark, [make_quote("a", 0), make_quote("b", 1)]))
    lake.dim_coin.overwrite(
        lake.dim_coin.read().withColumn("coin_id", F.upper("coin_id"))
    )
    refresh_downstream_layers(lake, reread_history)
    assert_rows(lake.dim_coin.read().select("coin_id"), [("a",), ("b",)])


def test_upsert_reports_merge_actions_and_is_atomic(spark, lake):
    def make_dim_coin(**names):
        return dim_coin_from_bronze(
            make_df(spark, [make_quote(c, 0, name=n) for c, n in names.items()])
        )

    upsert_dim_coin(lake, make_dim_coin(same=None, renamed="Old", retired="Gone"))
    merge_actions = upsert_dim_coin(
        lake, make_dim_coin(same=None, renamed=None, new="New")
    )
    assert_rows(
        merge_actions,
        [
            ("same", "unchanged"),
            ("renamed", "updated"),
            ("retired", "kept"),
            ("new", "inserted"),
        ],
    )
    failing_df = make_dim_coin(new="Other").withColumn(
        "name", F.raise_error("bad row").cast("string")
    )
    with pytest.raises(PySparkException, match="bad row"):
        upsert_dim_coin(lake, failing_df)
    assert_rows(
        lake.dim_coin.read().select("coin_id", "name"),
        [("same", None), ("renamed", None), ("retired", "Gone"), ("new", "New")],
    )


def test_orphan_facts_fail_referential_integrity_check(spark, lake):
    loads = load_delivery(
        lake, make_df(spark, [make_quote("a", 0), make_quote("b", 0)])
    )
    lake.dim_coin.overwrite(lake.dim_coin.read().filter("coin_id = 'a'"))
    with pytest.raises(IntegrityError, match="1 facts"):
        check_referential_integrity(lake, [day(0)])
    with pytest.raises(IntegrityError, match="1 facts"):
        audit_loads(lake, loads)


def test_deleted_fact_partition_is_reloaded(spark, lake, loaded_at_once):
    load_delivery(lake, make_df(spark, two_day_market()))
    [partition_dir] = Path(lake.fact_prices.path).glob(f"*/ingestion_date={day(0)}")
    shutil.rmtree(partition_dir)
    reopened_lake = Lake(spark, lake.root)
    assert refresh_downstream_layers(reopened_lake)[-1].rows_written == 3
    assert_same_tables(collect_tables(reopened_lake), loaded_at_once)


def test_gold_is_refreshed_after_silver_rebuild(spark, lake, loaded_at_once):
    first_batch, second_batch = (
        [r for r in two_day_market() if r["ingestion_date"] == day(n)] for n in (0, 1)
    )
    load_delivery(lake, make_df(spark, first_batch), list_size=1)
    shutil.rmtree(lake.silver.path)
    reopened_lake = Lake(spark, lake.root)
    load_delivery(reopened_lake, make_df(spark, second_batch))
    assert_same_tables(collect_tables(reopened_lake), loaded_at_once)


def test_silver_rebuild_preserves_corrections(spark, lake):
    load_delivery(
        lake,
        make_df(spark, [make_quote(c, 0, name="stored", market_cap=10) for c in "ab"]),
    )
    apply_corrections(
        lake,
        make_df(
            spark,
            [make_quote("a", 0, 9, name="later"), make_quote("b", 0, name="a tie")],
        ),
    )
    apply_corrections(
        lake,
        make_df(
            spark,
            [make_quote("a", 0, 9, name="a tie"), make_quote("c", 0, market_cap=30)],
        ),
    )
    corrected_tables = collect_tables(lake)
    shutil.rmtree(lake.silver.path)
    reopened_lake = Lake(spark, lake.root)
    refresh_downstream_layers(reopened_lake)
    assert_same_tables(collect_tables(reopened_lake), corrected_tables)
    assert_rows(
        reopened_lake.silver.read().select("name"), [("later",), ("stored",), (None,)]
    )


def test_date_with_only_null_ids_is_not_stale_after_load(spark, lake):
    load_delivery(lake, make_df(spark, [make_quote(None, 0)]))
    assert find_stale_dates(lake) == []


def test_top_n_limit_is_applied_per_date_before_computing_dominance(spark, lake):
    market_caps = {"b": 30, "c": 10, "a": 10, "unknown": None}
    rows = [
        make_quote(coin_id, 0, market_cap=cap) for coin_id, cap in market_caps.items()
    ]
    _, silver_report, *_ = load_delivery(
        lake, make_df(spark, [*rows, rows[0], make_quote("alone", 1)]), list_size=2
    )
    assert (
        silver_report.rows_read,
        silver_report.rows_dropped,
        silver_report.rows_written,
    ) == (6, 1, 3)
    assert "5 left after skipping and deduplication" in str(silver_report)
    assert lake.bronze.read().count() == 6
    dominance_df = lake.fact_prices.read().select("coin_id", "market_dominance_pct")
    assert_rows(dominance_df, [("b", 75.0), ("a", 25.0), ("alone", None)])


@pytest.mark.parametrize("stops", [False, True])
def test_correction_recomputes_top_n(spark, lake, monkeypatch, stops):
    def fail_gold_load(*args):
        raise OSError("machine lost")

    def make_quotes(day_offset, **market_caps):
        return [
            make_quote(coin_id, day_offset, market_cap=cap)
            for coin_id, cap in market_caps.items()
        ]

    load_delivery(
        lake, make_df(spark, make_quotes(0, typo=900, a=30, b=10, c=5)), list_size=2
    )
    corrections_df = make_df(
        spark, [make_quote("typo", 0, 9, market_cap=9), *make_quotes(1, a=1, b=1, c=1)]
    )
    if stops:
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="machine lost"
        ):
            patch.setattr("coinstrata.plans.refresh.load_gold", fail_gold_load)
            apply_corrections(lake, corrections_df, list_size=2)
        refresh_downstream_layers(lake, list_size=2)
    else:
        apply_corrections(lake, corrections_df, list_size=2)
    dominance_df = lake.fact_prices.read().select(
        "ingestion_date", "coin_id", "market_dominance_pct"
    )
    expected = [
        (day(0), "a", 75.0),
        (day(0), "b", 25.0),
        (day(1), "a", 50.0),
        (day(1), "b", 50.0),
    ]
    assert_rows(dominance_df, expected)
    assert_rows(lake.dim_coin.read().select("coin_id"), [("a",), ("b",)])

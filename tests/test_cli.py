import re
from pathlib import Path

import pytest

from coinstrata import schemas
from coinstrata.catalog import QUERIES
from coinstrata.cli import main
from coinstrata.streaming.monitors import load_counts
from tests.builders import (
    coin,
    day,
    make_quote,
    make_response,
    two_day_market,
    write_rows,
)
from tests.compare import assert_rows


def test_daily_workflow_end_to_end(spark, lake, tmp_path, capsys):
    def run_cli(*args):
        main([*map(str, args), "--root", lake.root], spark)

    write_rows(tmp_path / "delivery.parquet", two_day_market())
    response_rows = [make_response(1, [coin("omega", name="Omega", market_cap=7)], 2)]
    write_rows(tmp_path / "landing" / "run.parquet", response_rows, schemas.RESPONSE)
    write_rows(
        tmp_path / "late.parquet",
        [make_quote("omega", 2, 9, name="Omega", market_cap=8)],
    )

    run_cli("deliver", tmp_path / "delivery.parquet")
    run_cli("refresh", tmp_path / "landing")
    run_cli("correct", tmp_path / "late.parquet")
    run_cli("dashboard")
    date_filters = [
        "--where",
        "ingestion_date",
        day(1),
        "--where",
        "ingestion_date",
        day(2),
    ]
    output_path = tmp_path / "result"
    run_cli(
        "measures",
        "--only",
        "total_market_cap",
        "--by",
        "day_name",
        *date_filters,
        "--output",
        output_path,
    )
    run_cli("sql", "SELECT count(*) FROM fact_prices", "--output", tmp_path / "count")
    run_cli("audit", "gold")

    assert_rows(
        spark.read.parquet(str(output_path)),
        [("Monday", 20_000_000_000), ("Tuesday", 8)],
    )
    assert lake.report("top_coin_card").read().first().label == "Beta"
    assert_rows(spark.read.parquet(str(tmp_path / "count")), [(9,)])
    assert str(day(2)) in capsys.readouterr().out

    run_cli("superseded")
    superseded_dirs = capsys.readouterr().out.splitlines()
    active_files = [
        file
        for table in lake.layer_tables().values()
        for file in table.read().inputFiles()
    ]
    assert superseded_dirs and not any(
        directory in file for directory in superseded_dirs for file in active_files
    )


def test_loads_top_n_coins_and_filters_dashboard(spark, lake, tmp_path):
    write_rows(tmp_path / "delivery.parquet", two_day_market())
    for command in (
        ["deliver", str(tmp_path / "delivery.parquet"), "--top", "2"],
        ["dashboard", "--where", "market_cap_category", "Mid Cap"],
        ["query", "headline_cards", "--output", str(tmp_path / "cards")],
    ):
        main([*command, "--root", lake.root], spark)
    assert lake.report("top_coin_card").read().first().label == "Alpha Prime"
    assert (
        spark.read.parquet(str(tmp_path / "cards")).first().total_market_cap
        == 38_850_000_000
    )


def test_deliver_merges_schemas_across_files(spark, lake, tmp_path):
    extended_schema = schemas.build_schema(schemas.BRONZE, holders=schemas.LONG)
    write_rows(tmp_path / "delivery" / "0.parquet", [make_quote("a", 0)])
    write_rows(
        tmp_path / "delivery" / "1.parquet",
        [make_quote("b", 0, holders=3)],
        extended_schema,
    )
    main(["deliver", str(tmp_path / "delivery"), "--root", lake.root], spark)
    assert_rows(lake.silver.read().select("id", "holders"), [("a", None), ("b", 3)])


def test_stream_processes_available_data_and_terminates(spark, lake, tmp_path):
    write_rows(tmp_path / "polls" / "first.parquet", two_day_market())
    main(["stream", "silver", str(tmp_path / "polls"), "--root", lake.root], spark)
    assert lake.silver.read().count() == 8


def test_streams_chain_from_responses_to_gold(spark, lake, tmp_path):
    for hour, cap in [(6, 10), (7, 30)]:
        response_rows = [
            make_response(hour, [coin(f"at-{hour}", market_cap=cap)], 0, hour)
        ]
        write_rows(
            tmp_path / "landing" / f"{hour}.parquet", response_rows, schemas.RESPONSE
        )
        main(
            ["stream", "bronze", str(tmp_path / "landing"), "--root", lake.root], spark
        )
        lake.bronze.replace_dates(lake.bronze.read())
        for command in (["stream", "silver"], ["stream", "load-counts"], ["catch-up"]):
            main([*command, "--root", lake.root], spark)
    assert_rows(
        lake.fact_prices.read().select(
            "coin_id", "ingestion_date", "market_dominance_pct"
        ),
        [("at-6", day(0), 25.0), ("at-7", day(0), 75.0)],
    )
    assert load_counts().read(lake).first().total_records == 2


def test_report_fails_on_nonexistent_root(spark, tmp_path):
    with pytest.raises(SystemExit, match="nothing has been loaded"):
        main(["measures", "--root", str(tmp_path / "lkae")], spark)


def test_query_prints_result(spark, odd_dir, capsys):
    main(["query", "market_cap_by_tier", odd_dir], spark)
    assert "Micro Cap" in capsys.readouterr().out


def test_every_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == QUERIES.keys()

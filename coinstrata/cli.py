"""Load and report on daily coin-market snapshots."""

import argparse
import datetime as dt
import logging
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from coinstrata import schemas, studies
from coinstrata.catalog import QUERIES
from coinstrata.plans import refresh
from coinstrata.plans.publish import publish_gold
from coinstrata.quality.audits import audit_bronze, audit_gold, audit_silver
from coinstrata.quality.progress import reconcile
from coinstrata.reporting import dashboard, measures, serving
from coinstrata.reporting.star import Star
from coinstrata.session import build_session
from coinstrata.sources.feeds import create_append_feed
from coinstrata.sources.lake import Lake
from coinstrata.sources.landing import LAYOUTS, read_bronze_rows, stream_files
from coinstrata.streaming import layers, monitors

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("coinstrata").setLevel(logging.INFO)
    args.run(spark or build_session(args.master), args)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """take landed responses through bronze, silver and gold"""
    refresh.refresh(
        spark,
        args.landing,
        args.root,
        layout=args.layout,
        fetched_at=args.fetched_at,
        history=_history(spark, args),
        list_size=args.top,
    )


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """bring silver and gold level with bronze, for example after a stop"""
    refresh.refresh_downstream_layers(
        _open_existing_lake(spark, args), args.reread_history, args.top
    )


def _deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """load the unseen dates of typed bronze rows"""
    refresh.load_delivery(
        _open_lake(spark, args), read_bronze_rows(spark, args.delivery), args.top
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """load only the missed past dates of typed bronze rows"""
    refresh.backfill(
        _open_lake(spark, args), read_bronze_rows(spark, args.delivery), args.top
    )


def _correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """deliver typed bronze rows, merging those of loaded dates instead of skipping them"""
    refresh.apply_corrections(
        _open_lake(spark, args), read_bronze_rows(spark, args.delivery), args.top
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """summarize a stored layer date by date, or compare the dates across layers"""
    lake = _open_existing_lake(spark, args)
    is_cross_layer = args.layer == "across"
    _write_or_show(
        reconcile(lake, args.top) if is_cross_layer else _AUDITS[args.layer](lake), args
    )


def _measures(spark: SparkSession, args: argparse.Namespace) -> None:
    """evaluate report measures over the stored star schema"""
    facts_df = Star.stored(_open_existing_lake(spark, args)).labelled()
    if args.wide:
        facts_df = measures.with_decimal_amounts(facts_df)
    _write_or_show(
        measures.evaluate(facts_df, args.only, args.by, _build_filters(args)), args
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """run Spark SQL on bronze, silver, dim_coin, dim_date and fact_prices"""
    _open_existing_lake(spark, args).create_views()
    _write_or_show(spark.sql(args.statement), args)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """store the four visuals of the overview page"""
    dashboard.publish_overview(_open_existing_lake(spark, args), _build_filters(args))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """publish the star schema as three catalog tables that any tool can read"""
    publish_gold(_open_existing_lake(spark, args), args.database)


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """list the folders that later writes have replaced, for a retention job to remove"""
    lake = _open_lake(spark, args)
    # Exclude bronze: streams still read its appends, even after they have been compacted.
    tables = [lake.silver, lake.dim_coin, lake.dim_date, lake.fact_prices]
    tables += [
        lake.rejected_responses,
        lake.screened_quotes,
        layers.live_dim_coin(lake),
    ]
    tables += map(lake.report, dashboard.VISUALS)
    for summary in (factory(lake) for factory in _SUMMARIES.values()):
        tables += [summary.table(lake), summary.evidence(lake)]
    for table in tables:
        for folder in table.superseded_folders():
            print(folder)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """keep a table current from landing files, or from the appends to bronze"""
    lake = _open_lake(spark, args)
    if args.source:
        schema = schemas.RESPONSE if args.job == "bronze" else schemas.BRONZE
        stream_df = stream_files(
            spark, args.source, schema, args.format, args.files_per_batch
        )
    elif args.job == "bronze":
        raise SystemExit("the bronze job needs a folder of landed responses")
    else:
        stream_df = create_append_feed(lake.bronze, args.files_per_batch)
    start_stream = _LAYER_STREAMS.get(args.job) or _SUMMARIES[args.job](lake).follow
    start_stream(lake, stream_df, args.interval).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a report, check, analysis or model on a data folder or on a lake"""
    available = (*serving.REPORT_NAMES, *studies.STUDY_NAMES) if args.root else QUERIES
    if args.name not in available:
        raise SystemExit(f"{args.name} is not one of: {', '.join(available)}")
    if args.root and args.name in studies.STUDY_NAMES:
        _write_or_show(studies.run_study(spark, args.root, args.name), args)
    elif args.root:
        selections_df = spark.read.parquet(args.selections) if args.selections else None
        _write_or_show(
            serving.serve_report(spark, args.root, args.name, selections_df), args
        )
    else:
        _write_or_show(QUERIES[args.name](spark, args.data), args)


_AUDITS = {
    "bronze": lambda lake: audit_bronze(lake.bronze.read()),
    "silver": lambda lake: audit_silver(lake.silver.read()),
    "gold": lambda lake: audit_gold(Star.stored(lake)),
}

_LAYER_STREAMS = {
    "bronze": layers.follow_responses,
    "silver": layers.follow_silver,
    "dim-coin": layers.follow_dim_coin,
}

_SUMMARIES = {
    "load-counts": lambda lake: monitors.load_counts(),
    "price-bars": lambda lake: monitors.daily_price_bars(),
    "tier-market-cap": lambda lake: monitors.build_tier_market_cap_summary(
        lake.dim_coin.read
    ),
    "new-highs": lambda lake: monitors.new_high_alerts(),
}


def _build_filters(args: argparse.Namespace) -> measures.Filters:
    filters = defaultdict(list)
    for column, value in args.where:
        filters[column].append(value)
    return filters


def _history(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return spark.read.parquet(args.history) if args.history else None


def _open_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(spark, args.root, _history(spark, args))


def _open_existing_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    lake = _open_lake(spark, args)
    if not any(table.exists() for table in lake.layer_tables().values()):
        raise SystemExit(f"nothing has been loaded into {args.root}")
    return lake


def _write_or_show(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    lake_parser = argparse.ArgumentParser(add_help=False)
    lake_parser.add_argument("--root", required=True, help="the folder of the lake")
    lake_parser.add_argument(
        "--history", help="an existing raw history that bronze continues"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )
    top_n_parser = argparse.ArgumentParser(add_help=False)
    top_n_parser.add_argument(
        "--top", type=int, help="silver keeps only this many coins of each date"
    )
    filter_parser = argparse.ArgumentParser(add_help=False)
    filter_parser.add_argument(
        "--where", nargs=2, action="append", default=[], metavar=("COLUMN", "VALUE")
    )

    parser = argparse.ArgumentParser(prog="coinstrata", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command, *parents: argparse.ArgumentParser):
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = add_command("refresh", _refresh, lake_parser, top_n_parser)
    refresh_parser.add_argument("landing", help="the folder of landed responses")
    refresh_parser.add_argument("--layout", choices=LAYOUTS, default="parquet")
    refresh_parser.add_argument(
        "--fetched-at", type=dt.datetime.fromisoformat, help="ISO time with offset"
    )

    add_command("catch-up", _catch_up, lake_parser, top_n_parser).add_argument(
        "--reread-history",
        action="store_true",
        help="rebuild the coin dimension from silver alone",
    )
    for name, handler in [
        ("deliver", _deliver),
        ("backfill", _backfill),
        ("correct", _correct),
    ]:
        add_command(name, handler, lake_parser, top_n_parser).add_argument(
            "delivery", help="bronze rows as Parquet"
        )

    audit_parser = add_command(
        "audit", _audit, lake_parser, output_parser, top_n_parser
    )
    audit_parser.add_argument("layer", choices=[*_AUDITS, "across"])
    add_command("sql", _sql, lake_parser, output_parser).add_argument("statement")
    add_command("dashboard", _dashboard, lake_parser, filter_parser)
    add_command("publish", _publish, lake_parser).add_argument(
        "--database", default="gold"
    )
    add_command("superseded", _superseded, lake_parser)

    measures_parser = add_command(
        "measures", _measures, lake_parser, output_parser, filter_parser
    )
    measures_parser.add_argument(
        "--only", nargs="+", choices=measures.MEASURES, default=measures.MEASURES
    )
    measures_parser.add_argument(
        "--wide", action="store_true", help="totals as decimals, beyond a bigint"
    )
    measures_parser.add_argument("--by", nargs="+", default=[], metavar="COLUMN")

    stream_parser = add_command("stream", _stream, lake_parser)
    stream_parser.add_argument("job", choices=[*_LAYER_STREAMS, *_SUMMARIES])
    stream_parser.add_argument(
        "source",
        nargs="?",
        help="responses for bronze; else bronze rows, by default the lake's",
    )
    stream_parser.add_argument(
        "--format", choices=("parquet", "json"), default="parquet"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and end"
    )

    query_parser = add_command("query", _query, output_parser)
    query_parser.add_argument("name", help=", ".join(QUERIES))
    source_group = query_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "data", nargs="?", help="a folder with bronze_prices.parquet and the rest"
    )
    source_group.add_argument(
        "--root", help="a lake: gold serves the reports, and silver the analyses"
    )
    query_parser.add_argument(
        "--selections", help="with --root, saved filters as Parquet"
    )
    return parser

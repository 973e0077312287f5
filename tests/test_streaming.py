"""Check that streaming results match batch results despite out-of-order data, restarts and crashes."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from coinstrata import schemas
from coinstrata.layers.bronze import build_bronze, validate_responses
from coinstrata.layers.gold import dim_coin_from_bronze
from coinstrata.layers.silver import build_silver
from coinstrata.plans.bronze_load import append_delivery, ingest_responses
from coinstrata.sources.feeds import create_append_feed
from coinstrata.sources.lake import Lake
from coinstrata.sources.landing import read_landing, stream_files
from coinstrata.sources.tables import DatedTable, Table
from coinstrata.streaming import layers, monitors
from tests.builders import (
    coin,
    day,
    make_df,
    timestamp_at,
    make_quote,
    make_response,
    write_rows,
)
from tests.compare import assert_rows


@pytest.fixture(scope="module")
def polls():
    """Return shuffled polls with duplicates, where later loads reprice and resend earlier quotes."""
    rng = random.Random(13)
    rows = [
        make_quote(
            coin_id,
            day_offset,
            hour,
            name=f"{coin_id} at {hour}",
            last_updated=rng.choice(
                [
                    None,
                    *(
                        timestamp_at(day_offset, quote_hour).isoformat()
                        for quote_hour in (-30, 1, 2)
                    ),
                ]
            ),
            current_price=rng.choice([None, 0.0, 1.0, 2.0, 3.0, 4.0]),
            ath=rng.choice([None, 0.0, 2.0]),
            market_cap=rng.choice([None, 10 ** rng.randint(7, 11)]),
        )
        for coin_id in "abcdef"
        for day_offset in range(3)
        for hour in range(20 if coin_id == "a" else 3)
    ]
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    return rows


@pytest.fixture
def stream_with_a_crash(spark, lake, tmp_path, monkeypatch):
    """Return a helper that streams rows over three runs, failing the second right after a write."""

    def run(start_query, rows, crash_after, schema=schemas.BRONZE):
        def write_and_process_chunks(*chunk_ids):
            for chunk_id in chunk_ids:
                write_rows(
                    tmp_path / "landing" / f"{chunk_id}.parquet",
                    rows[chunk_id::4],
                    schema,
                )
            stream = stream_files(
                spark, str(tmp_path / "landing"), schema, files_per_batch=1
            )
            start_query(Lake(spark, lake.root), stream).awaitTermination()

        original_write = getattr(*crash_after)

        def write_then_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            raise OSError("machine lost")

        write_and_process_chunks(0)
        with monkeypatch.context() as patch:
            patch.setattr(*crash_after, write_then_fail)
            with pytest.raises(StreamingQueryException, match="machine lost"):
                write_and_process_chunks(1)
        write_and_process_chunks(2, 3)

    return run


def test_missing_landing_directory_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_files(spark, str(tmp_path / "lnading"), schemas.BRONZE)


def test_each_response_is_stored_exactly_once(spark, lake, stream_with_a_crash):
    responses = [
        make_response(n, [coin("a"), coin(str(n % 2))], n % 3, hour=n) for n in range(8)
    ]
    responses += [make_response(n, "[]") for n in range(8, 11)]
    stream_with_a_crash(
        layers.follow_responses, responses, (DatedTable, "append"), schemas.RESPONSE
    )
    validated_df = validate_responses(make_df(spark, responses, schemas.RESPONSE))
    assert_rows(lake.bronze.read(), build_bronze(validated_df, lineage=["response_id"]))
    assert_rows(
        lake.rejected_responses.read().select("response_id"), [(8,), (9,), (10,)]
    )


def test_streamed_silver_matches_batch_build(spark, lake, polls, stream_with_a_crash):
    stream_with_a_crash(layers.follow_silver, polls, (DatedTable, "append"))
    assert_rows(lake.silver.read(), build_silver(make_df(spark, polls)))


def test_late_row_does_not_overwrite_newer_attributes(
    spark, lake, polls, stream_with_a_crash
):
    stream_with_a_crash(layers.follow_dim_coin, polls, (Table, "append"))
    streamed_df = layers.live_dim_coin(lake).read().select(*schemas.DIM_COIN.names)
    assert_rows(streamed_df, dim_coin_from_bronze(make_df(spark, polls)))


@pytest.mark.parametrize(
    ("monitor", "crash_after"),
    [
        (monitors.load_counts, (Table, "overwrite")),
        (monitors.load_counts, (DatedTable, "append")),
        (monitors.daily_price_bars, (DatedTable, "append")),
        (monitors.new_high_alerts, (DatedTable, "append")),
    ],
)
def test_streaming_summary_matches_batch_summary(
    spark, lake, polls, stream_with_a_crash, monitor, crash_after
):
    summary = monitor()
    stream_with_a_crash(summary.follow, polls, crash_after)
    assert_rows(summary.read(lake), summary.of(make_df(spark, polls)))


def test_superseding_quote_replaces_previous_contribution_to_tier_total(
    spark, lake, polls, stream_with_a_crash
):
    dim_rows = [
        {"coin_id": coin_id, "market_cap_category": "Mid Cap"} for coin_id in "abc"
    ]
    summary = monitors.build_tier_market_cap_summary(
        lambda: make_df(spark, dim_rows, schemas.DIM_COIN)
    )
    stream_with_a_crash(summary.follow, polls, (Table, "overwrite"))
    assert_rows(summary.read(lake), summary.of(make_df(spark, polls)))


def test_redelivered_stale_quote_does_not_rewrite_partition(spark, lake, tmp_path):
    bars = monitors.daily_price_bars()
    for day_offset in (0, 1):
        stale_quote = make_quote(
            "stale",
            day_offset,
            current_price=1.0,
            last_updated=timestamp_at(-90).isoformat(),
        )
        rows = [stale_quote, make_quote("fresh", day_offset, current_price=2.0)]
        write_rows(tmp_path / "landing" / f"{day_offset}.parquet", rows)
        stream = stream_files(spark, str(tmp_path / "landing"), schemas.BRONZE)
        bars.follow(lake, stream).awaitTermination()
    assert bars.table(lake).dates() == {day(-90), day(0), day(1)}
    assert bars.table(lake).dates_written_after(1) == {day(1)}


def test_running_tier_total_query_picks_up_dimension_update(spark, lake, tmp_path):
    totals = monitors.build_tier_market_cap_summary(lake.dim_coin.read)
    write_rows(tmp_path / "landing" / "0.parquet", [make_quote("a", 0, market_cap=1)])
    stream = stream_files(spark, str(tmp_path / "landing"), schemas.BRONZE)
    query = totals.follow(lake, stream, "100 milliseconds")
    try:
        query.processAllAvailable()
        lake.dim_coin.overwrite(
            dim_coin_from_bronze(make_df(spark, [make_quote("a", 0)]))
        )
        write_rows(tmp_path / "1.parquet", [make_quote("a", 1, market_cap=2)])
        (tmp_path / "1.parquet").rename(tmp_path / "landing" / "1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(totals.read(lake), [(day(0), None, 1, 1), (day(1), "Micro Cap", 1, 2)])


def test_superseded_quote_is_retracted_from_tier_totals(spark, lake, tmp_path):
    totals = monitors.build_tier_market_cap_summary(lake.dim_coin.read)
    for hour, cap, expected_tier in [
        (1, 5, None),
        (2, None, None),
        (3, 7, "Micro Cap"),
    ]:
        if expected_tier:
            lake.dim_coin.overwrite(
                dim_coin_from_bronze(make_df(spark, [make_quote("a", 0)]))
            )
        write_rows(
            tmp_path / "landing" / f"{hour}.parquet",
            [make_quote("a", 0, hour, market_cap=cap)],
        )
        stream = stream_files(spark, str(tmp_path / "landing"), schemas.BRONZE)
        totals.follow(lake, stream).awaitTermination()
        assert_rows(totals.read(lake), [(day(0), expected_tier, 1, cap)])


def test_write_amplification_is_at_most_3x_for_micro_batches_in_one_partition(
    spark, lake, tmp_path
):
    for batch_id in range(20):
        coin_ids = [f"{batch_id}-{index}" for index in range(10)]
        rows = [
            make_quote(coin_id, 0, current_price=1.0, market_cap=batch_id)
            for coin_id in coin_ids
        ]
        write_rows(tmp_path / "polls" / f"{batch_id}.parquet", rows)
        responses = [make_response(batch_id, list(map(coin, coin_ids)))]
        write_rows(
            tmp_path / "responses" / f"{batch_id}.parquet", responses, schemas.RESPONSE
        )
    write_rows(tmp_path / "polls" / "empty.parquet", [])
    polls = stream_files(
        spark, str(tmp_path / "polls"), schemas.BRONZE, files_per_batch=1
    )
    responses = stream_files(
        spark, str(tmp_path / "responses"), schemas.RESPONSE, files_per_batch=1
    )
    bars = monitors.daily_price_bars()
    query_starters = [layers.follow_silver, layers.follow_dim_coin, bars.follow]
    for query in [
        layers.follow_responses(lake, responses),
        *(start(lake, polls) for start in query_starters),
    ]:
        query.awaitTermination()

    tables = [lake.bronze, lake.silver, layers.live_dim_coin(lake)]
    for table in [*tables, bars.table(lake), bars.evidence(lake)]:
        rows_per_load = [
            sum(pq.read_metadata(file).num_rows for file in load_dir.rglob("*.parquet"))
            for load_dir in Path(table.path).glob("load=*")
        ]
        assert table.read().count() == 200
        assert all(rows_per_load) and 200 < sum(rows_per_load) <= 3 * 200
    assert not lake.rejected_responses.exists()
    assert_rows(
        lake.silver.read(), build_silver(spark.read.parquet(str(tmp_path / "polls")))
    )


def test_append_retried_after_failure_is_streamed_once(spark, lake):
    df = make_df(spark, [make_quote("a", 0), make_quote("b", 0)])
    writer_without_marker = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.partitionBy("ingestion_date").parquet(
        f"{lake.bronze.path}/load=00000001-append"
    )
    append_delivery(lake, df)
    lake.bronze.append(
        make_df(spark, [make_quote("finished but not yet announced", 1)])
    )

    counts = monitors.load_counts()
    counts.follow(lake, create_append_feed(lake.bronze)).awaitTermination()
    counts_df = counts.read(lake).select("ingestion_date", "total_records")
    assert_rows(counts_df, [(day(0), 2), (day(1), 1)])


@pytest.mark.parametrize("streamed", [False, True])
def test_malformed_json_lines_are_quarantined_and_valid_lines_load(
    spark, lake, tmp_path, streamed
):
    lines = [
        json.dumps(make_response(n, [coin(str(n))]), default=str) for n in range(3)
    ]
    # The second line is intentionally truncated, and the last is an empty JSON object.
    landing_file = tmp_path / "run.json"
    landing_file.write_text("\n".join([lines[0], lines[1][:70], lines[2], "{}"]))
    for _ in range(2):
        if streamed:
            stream = stream_files(spark, str(landing_file), schemas.RESPONSE, "json")
            layers.follow_responses(lake, stream).awaitTermination()
        else:
            ingest_responses(lake, read_landing(spark, str(landing_file), "json"))
    assert_rows(lake.bronze.read().select("id"), [("0",), ("2",)])
    rejected_bodies = [
        row.body.split("run.json\n")[1]
        for row in lake.rejected_responses.read().collect()
    ]
    assert sorted(rejected_bodies) == [lines[1][:70], "{}"]

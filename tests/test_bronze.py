"""Test bronze ingestion. All response bodies are synthetic, and many are deliberately malformed."""

import json

import pytest

from coinstrata import schemas
from coinstrata.layers.bronze import build_bronze, validate_responses
from coinstrata.plans.bronze_load import append_delivery, ingest_responses
from coinstrata.quality.responses import detect_schema_drift
from coinstrata.sources.landing import read_landing
from tests.builders import coin, day, make_df, timestamp_at, make_quote, make_response
from tests.compare import assert_rows

VALID_BODY = json.dumps([coin("a")])


def responses(spark, *bodies):
    return make_df(
        spark, [make_response(*entry) for entry in enumerate(bodies)], schemas.RESPONSE
    )


def make_body_with_raw_fields(raw_fields):
    """Return a single-coin response body with `raw_fields` appended verbatim to the JSON object."""
    return f"{VALID_BODY[:-2]}, {raw_fields}}}]"


def select_verdicts(validated_df):
    return validated_df.orderBy("response_id").select(
        "verdict", "record_count", "bad_field"
    )


def test_body_is_malformed_unless_json_array_of_objects(spark):
    bodies = [
        None,
        "",
        " ",
        "null",
        "<html>",
        VALID_BODY[1:-1],
        VALID_BODY[:-1],
        f"[{VALID_BODY}]",
    ]
    bodies += [
        f"{VALID_BODY} trailing",
        f"{VALID_BODY},{VALID_BODY}",
        f"{VALID_BODY}]",
        VALID_BODY.replace('"', "'"),
    ]
    bodies += [f"{VALID_BODY[:-1]}, {item}]" for item in ("null", "1", '""', "[]", "")]
    bodies += [
        make_body_with_raw_fields(f'"ath": {value}')
        for value in ("NaN", "01", "1.", "+1", '"a\tb"')
    ]
    bodies += [VALID_BODY + ',[{"seal":0}]] <html>']
    result_df = select_verdicts(validate_responses(responses(spark, *bodies)))
    assert_rows(result_df, [("malformed", None, None)] * len(bodies), ordered=True)


def test_first_failed_check_determines_verdict(spark):
    partial_coin = {
        name: 1
        for name in schemas.PAYLOAD.names
        if name not in ("symbol", "max_supply")
    }
    cases = [
        (f" \n{VALID_BODY}\n", ("ok", 1, None)),
        (" [ ] ", ("empty", 0, None)),
        ([{}], ("missing_field", 1, "ath")),
        ([partial_coin | {"ath": "high"}], ("missing_field", 1, "max_supply")),
        (
            [partial_coin | {"max_supply": 1, "Symbol": 1}],
            ("missing_field", 1, "symbol"),
        ),
        (
            [partial_coin | {"max_supply": 1, "nested": coin("a")}],
            ("missing_field", 1, "symbol"),
        ),
        ([partial_coin, {"symbol": None, "max_supply": None}], ("ok", 2, None)),
        (
            [coin("a", low_24h="NaN"), coin("b", high_24h="")],
            ("bad_number", 2, "high_24h"),
        ),
        ([coin("a", total_supply=True)], ("bad_number", 1, "total_supply")),
        ([coin("a", ath=[1])], ("bad_number", 1, "ath")),
        (
            [coin("a", ath=" -1.5E+3 ", market_cap="n/a", total_volume={})],
            ("ok", 1, None),
        ),
        (
            make_body_with_raw_fields('"ath": "high", "ath": 1, "x": {"y": 1, "y": 2}'),
            ("ok", 1, None),
        ),
    ]
    bodies, expected = zip(*cases, strict=True)
    assert_rows(
        select_verdicts(validate_responses(responses(spark, *bodies))),
        expected,
        ordered=True,
    )


def test_http_error_takes_precedence_over_valid_body(spark):
    rows = [
        make_response(n, VALID_BODY, status=status)
        for n, status in enumerate([None, 400, 399])
    ]
    expected = [("http_error", None, None), ("http_error", None, None), ("ok", 1, None)]
    result_df = select_verdicts(
        validate_responses(make_df(spark, rows, schemas.RESPONSE))
    )
    assert_rows(result_df, expected, ordered=True)


def test_values_are_cast_from_raw_json_text(spark):
    body = make_body_with_raw_fields(
        r'"\u0073ymbol": 1.50, "name": "café \"x\": 1", "market_cap": 9007199254740992.6,'
        r'"total_volume": "2.5", "market_cap_rank": 1e10, "current_price": " 1e-3", "ath": 7,'
        r'"id": "last", "platform": {"id": "inner"}'
    )
    bronze_df = build_bronze(validate_responses(responses(spark, body, "[]")))
    assert bronze_df.dtypes == make_df(spark, []).dtypes
    expected = make_quote(
        "last",
        0,
        symbol="1.50",
        name='café "x": 1',
        market_cap=9007199254740993,
        total_volume=2,
        current_price=0.001,
        ath=7.0,
        last_updated=None,
    )
    assert_rows(bronze_df, make_df(spark, [expected]))


def test_ingest_loads_first_valid_run_per_date_and_is_idempotent(spark, lake):
    append_delivery(lake, make_df(spark, [make_quote("stored", 0)]))
    response_rows = [
        make_response(1, [coin("date is loaded")], 0),
        make_response(2, "[]", 1, hour=0),
        make_response(3, [coin("retry"), coin("retry")], 1, hour=1),
        make_response(4, [coin("bad page")], 1, hour=1, status=500),
        make_response(5, [coin("later run")], 1, hour=23.9),
    ]
    first_result = ingest_responses(
        lake, make_df(spark, response_rows, schemas.RESPONSE)
    )
    rerun_result = ingest_responses(
        lake, make_df(spark, response_rows, schemas.RESPONSE)
    )

    assert_rows(lake.bronze.read().select("id"), [("stored",), ("retry",), ("retry",)])
    assert (first_result.rows_read, first_result.rows_written) == (4, 2)
    assert (first_result.dates_written, first_result.dates_skipped) == (
        [day(1)],
        [day(0)],
    )
    assert first_result.rejected_responses == {"empty": 1, "http_error": 1}
    assert rerun_result.status == "UP_TO_DATE"
    assert_rows(
        lake.rejected_responses.read().select("response_id", "verdict", "body"),
        [(2, "empty", "[]"), (4, "http_error", response_rows[3]["body"])],
    )


def test_extended_payload_schema_ingests_new_field(spark, lake):
    extended_schema = schemas.build_schema(schemas.PAYLOAD, holders=schemas.LONG)
    ingest_responses(lake, responses(spark, [coin("a", holders="12")]), extended_schema)
    assert_rows(lake.bronze.read().select("id", "holders"), [("a", 12)])


def test_schema_drift_distinguishes_numeric_strings_from_numbers(spark):
    body = r'[{"ath": "1", "k\"": {"a": 1, "a": 2}, "": "{"}, {"ath": true, "ath": 1e999, "s": []}]'
    assert_rows(
        detect_schema_drift(responses(spark, body, "[1]")).select(
            "field_name", "json_type", "is_kept"
        ),
        [
            ("ath", "string", True),
            ("ath", "number", True),
            ('k"', "object", False),
            ("", "string", False),
            ("s", "array", False),
        ],
    )


def test_body_files_get_ingestion_date_from_partition_directory(spark, lake, tmp_path):
    for day_offset, page in [(0, "first"), (0, "second"), (4, "first")]:
        file = (
            tmp_path / "landing" / f"ingestion_date={day(day_offset)}" / f"{page}.json"
        )
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(json.dumps([coin(page)], indent=2))
    ingest_responses(lake, read_landing(spark, str(tmp_path / "landing"), "bodies"))
    assert_rows(
        lake.bronze.read().select("id", "ingestion_date"),
        [("first", day(0)), ("second", day(0)), ("first", day(4))],
    )


def test_unpartitioned_body_files_require_fetched_at(spark, tmp_path):
    (tmp_path / "page.json").write_text(VALID_BODY)
    with pytest.raises(ValueError, match="fetched_at"):
        read_landing(spark, str(tmp_path), "bodies")
    landing_df = read_landing(spark, str(tmp_path), "bodies", timestamp_at(2))
    assert_rows(
        landing_df.select("ingestion_ts", "body"), [(timestamp_at(2), VALID_BODY)]
    )


def test_reads_responses_from_json_lines(spark, tmp_path):
    response_rows = [make_response(1, VALID_BODY), make_response(2, None, status=None)]
    lines = (
        json.dumps(row, default=lambda ts: ts.isoformat()) for row in response_rows
    )
    (tmp_path / "run.json").write_text("\n".join(lines))
    assert_rows(
        read_landing(spark, str(tmp_path), "json"),
        make_df(spark, response_rows, schemas.RESPONSE),
    )


def test_run_partitions_distinguish_runs_on_same_date(spark, lake, tmp_path):
    for run in ("063015", "180000"):
        file = (
            tmp_path
            / "landing"
            / f"ingestion_date={day(0)}"
            / f"run={run}"
            / "page.json"
        )
        file.parent.mkdir(parents=True)
        file.write_text(json.dumps([coin(run)]))
    ingest_responses(lake, read_landing(spark, str(tmp_path / "landing"), "bodies"))
    bronze_df = lake.bronze.read().select("id", "ingestion_ts")
    assert_rows(bronze_df, [("063015", timestamp_at(0, 6.5 + 1 / 240))])

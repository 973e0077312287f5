"""Test each quality check against hand-computed results, covering ties, nulls and date gaps."""

from coinstrata import schemas
from tests.builders import coin, day, timestamp_at, make_quote, make_response
from tests.compare import assert_rows


def test_only_first_valid_run_of_new_date_is_loaded(run_query):
    body = [coin("a"), coin("a")]
    response_rows = [
        make_response(1, body, 0),
        make_response(2, body, 1, 5, status=500),
        make_response(3, "[]", 1, 6),
    ]
    response_rows += [make_response(4, body, 1, 6), make_response(5, body, 1, 7)]
    tables = {"market_responses": (response_rows, schemas.RESPONSE)}
    assert_rows(
        run_query("ingest_run_outcomes", [make_quote("a", 0)], **tables),
        [
            (timestamp_at(0), day(0), 1, 1, 2, "SKIPPED", 0),
            (timestamp_at(1, 5), day(1), 1, 0, 0, "FAILED", 0),
            (timestamp_at(1, 6), day(1), 2, 1, 2, "LOADED", 2),
            (timestamp_at(1, 7), day(1), 1, 1, 2, "SKIPPED", 0),
        ],
    )


def test_duplicate_report_shows_latest_quote_even_from_earlier_load(run_query):
    rows = [make_quote("copied", 0, current_price=1.0)] * 2 + [
        make_quote("single", 0),
        make_quote("a", 0, 6),
    ]
    rows += [
        make_quote("a", 0, hour, current_price=float(hour), last_updated="?")
        for hour in (7, 8)
    ]
    assert_rows(
        run_query("bronze_duplicate_report", rows),
        [
            ("copied", day(0), 2, 1, 1.0, 1.0, timestamp_at(0), 1.0),
            ("a", day(0), 3, 3, 7.0, 8.0, timestamp_at(0, 6), None),
        ],
    )


def test_coverage_is_relative_to_previous_loaded_date(run_query):
    rows = [make_quote(coin_id, 0) for coin_id in "aab"] + [
        make_quote(coin_id, 2) for coin_id in "aBc"
    ]
    assert_rows(
        run_query("load_calendar_gaps", rows),
        [
            (day(0), 3, 2, False, None, None),
            (day(1), 0, 0, True, day(0), 0.0),
            (day(2), 3, 3, False, day(0), 50.0),
        ],
    )


def test_quote_is_stale_only_when_older_than_one_day(run_query):
    timestamps = [
        "2024-12-29T06:00:01Z",
        "2024-12-29T07:59:50+02:00",
        "2024-12-28T06:00:00Z",
    ]
    timestamps += ["2024-12-28T05:59:59.5Z", "soon"]
    rows = [make_quote(str(i), 0, last_updated=ts) for i, ts in enumerate(timestamps)]
    assert_rows(
        run_query("quote_freshness", [*rows, make_quote("a", 1, last_updated=None)]),
        [(day(0), 5, 1, 1, 1, 43205.0, 86400.5), (day(1), 1, 1, 0, 0, None, None)],
    )


def test_largest_orphan_breaks_ties_by_coin_id(run_query):
    caps = {"known": 9, "a": None, "c": 5, "b": 5}
    rows = [make_quote(coin_id, 0, market_cap=cap) for coin_id, cap in caps.items()]
    rows += [make_quote("known", 1), make_quote("Known", 2)]
    stored_coins = [{"coin_id": "known"}], schemas.DIM_COIN
    assert_rows(
        run_query("fact_orphan_check", rows, stored_coins=stored_coins),
        [
            (day(0), 4, 3, 10, "b"),
            (day(1), 1, 0, None, None),
            (day(2), 1, 1, None, "Known"),
        ],
    )


def test_reports_new_or_changed_late_rows_using_null_safe_comparison(run_query):
    existing_rows = [make_quote("same", 0), make_quote("changed", 0, market_cap=1)]
    late_rows = [
        make_quote("same", 0, 9),
        make_quote("same", 0, 8, market_cap=3),
        make_quote("unseen date", 1),
    ]
    late_rows += [
        make_quote("changed", 0, market_cap=1, current_price=0.0),
        make_quote("new", 0, market_cap=2),
    ]
    assert_rows(
        run_query(
            "ignored_late_rows",
            existing_rows,
            incoming_prices=(late_rows, schemas.BRONZE),
        ),
        [
            ("changed", day(0), "other_values", None, 0.0, 1, 1),
            ("new", day(0), "missing_coin", None, None, None, 2),
        ],
    )


def test_backlog_lists_dates_without_successful_load_and_latest_attempt(run_query):
    attempts = [
        (1, "silver", day(0), "Succeeded", timestamp_at(0, 7), None),
        (2, "silver", day(0), "Failed", timestamp_at(0, 8), "late"),
        (3, "gold", day(0), "InProgress", timestamp_at(0, 9), None),
        (4, "gold", day(0), "Failed", timestamp_at(0, 9), "disk full"),
        (5, "gold", None, "Failed", timestamp_at(1), "died early"),
    ]
    load_log = [
        dict(zip(schemas.LOAD_LOG.names, values, strict=True)) for values in attempts
    ]
    rows = [make_quote("a", 0), make_quote("a", 0), make_quote("a", 1)]
    assert_rows(
        run_query("load_backlog", rows, layer_loads=(load_log, schemas.LOAD_LOG)),
        [
            ("gold", day(0), 2, 2, timestamp_at(0, 9), "Failed", "disk full"),
            ("silver", day(1), 1, 0, None, None, None),
            ("gold", day(1), 1, 0, None, None, None),
        ],
    )

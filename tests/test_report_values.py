"""Check reports against hand-calculated rows, using market data with ties, nulls and a missing day."""

import datetime as dt

import pytest

from coinstrata import schemas
from tests.builders import BILLION as B
from tests.builders import day, make_quote
from tests.compare import assert_rows

LARGE = "Large Cap"
MID = "Mid Cap"
MICRO = "Micro Cap"
FIELDS = "name market_cap current_price ath total_volume price_change_percentage_7d_in_currency"
MARKET = [
    make_quote(coin_id, day_offset, **dict(zip(FIELDS.split(), values, strict=True)))
    for coin_id, day_offset, *values in [
        ("a", 0, "Old", 2 * B, 1.0, 2.0, 10, 4.0),
        ("a", 0, "Old", 2 * B, 1.0, 2.0, 10, 4.0),
        ("a", 3, "Big", 10 * B, 3.0, 2.0, 5, None),
        ("b", 0, "Twin", 30, 1.0, 4.0, None, 0.0),
        ("b", 1, "Twin", 0, 3.0, 4.0, 7, None),
        ("c", 1, "Twin", B, None, 1.0, 1, 2.0),
        ("d", 0, None, 30, 1.0, 2.0, None, None),
        ("e", 3, "Void", None, 1.0, 0.0, None, None),
    ]
]
TOTAL_MARKET_CAP = 13 * B + 60
ALL_MEASURES = (TOTAL_MARKET_CAP, 23, 70.0, "Big", 6 / 7, 1200 * B / TOTAL_MARKET_CAP)
MONDAY_MEASURES = (B, 8, 75.0, "Twin", 1.0, None)
PERIODS_2024 = [("year", "2024"), ("quarter", "2024-Q4"), ("month", "2024-12")]
PERIODS_2025 = [
    ("year", "2025"),
    ("quarter", "2025-Q1"),
    ("month", "2025-01"),
    ("day", "2025-01-01"),
]

EXPECTED = {
    "ath_by_coin": [("Big", 100.0, 1), (None, 50.0, 2), ("Twin", 50.0, 2)],
    "market_cap_by_tier": [
        (LARGE, 12 * B, 1200 * B / TOTAL_MARKET_CAP),
        (MID, B, 100 * B / TOTAL_MARKET_CAP),
        (MICRO, 60, 6000 / TOTAL_MARKET_CAP),
    ],
    "cross_filter_by_tier": [
        (LARGE, "ath_by_coin", "Big", 100.0),
        (LARGE, "market_cap_card", None, 12e9),
        (LARGE, "top_coin_card", "Big", 12e9),
        (MID, "market_cap_card", None, 1e9),
        (MID, "top_coin_card", "Twin", 1e9),
        (MICRO, "ath_by_coin", None, 50.0),
        (MICRO, "ath_by_coin", "Twin", 50.0),
        (MICRO, "market_cap_card", None, 60.0),
        (MICRO, "top_coin_card", None, 30.0),
    ],
    "cross_filter_by_name": [
        ("Big", LARGE, 12 * B, 12 * B),
        ("Twin", MID, B, B + 30),
        ("Twin", MICRO, 30, B + 30),
        (None, MICRO, 30, 30),
    ],
    "measures_calendar_rollup": [
        ("all", "all", 5, *ALL_MEASURES),
        *[
            (*p, 4, 3 * B + 60, 18, 50.0, "Big", 1.2, 200 * B / (3 * B + 60))
            for p in PERIODS_2024
        ],
        *[(*p, 2, 10 * B, 5, 150.0, "Big", 0.0, 100.0) for p in PERIODS_2025],
        (
            "day",
            "2024-12-29",
            3,
            2 * B + 60,
            10,
            125 / 3,
            "Big",
            4 / 3,
            200 * B / (2 * B + 60),
        ),
        ("day", "2024-12-30", 2, *MONDAY_MEASURES),
    ],
    "closing_market_cap_rollup": [
        *[(*period, day(3), 2, 10 * B) for period in [("all", "all"), *PERIODS_2025]],
        *[(*period, day(1), 2, B) for period in [("day", "2024-12-30"), *PERIODS_2024]],
        ("day", "2024-12-29", day(0), 3, 2 * B + 60),
    ],
    "total_market_cap_by_day": [
        (day(0), LARGE, 2 * B, None),
        (day(0), MID, None, 2 * B),
        (day(0), MICRO, 60, 60),
        (day(1), MID, B, B),
        (day(1), MICRO, 0, 0),
        (day(3), LARGE, 10 * B, 10 * B),
        (day(3), MICRO, None, None),
    ],
    "total_volume_by_week": [
        (2024, 52, True, 10, 1),
        (2024, 1, False, 8, 1),
        (2025, 1, False, 5, 1),
    ],
    "avg_price_vs_ath_by_month": [
        (2024, 12, LARGE, 50.0, 1),
        (2024, 12, MICRO, 50.0, 3),
        (2025, 1, LARGE, 150.0, 1),
    ],
    "top_coin_by_day_and_tier": [
        (day(0), LARGE, "Big", 2 * B),
        (day(0), MICRO, None, 30),
        (day(1), MID, "Twin", B),
        (day(1), MICRO, "Twin", 0),
        (day(3), LARGE, "Big", 10 * B),
        (day(3), MICRO, "Void", None),
    ],
    "avg_change_7d_by_tier": [
        (2024, 12, LARGE, 4.0, 4.0, 0),
        (2024, 12, MID, 2.0, 2.0, 0),
        (2024, 12, MICRO, 0.0, 0.0, 2),
        (2025, 1, LARGE, 0.0, None, 1),
        (2025, 1, MICRO, 0.0, None, 1),
    ],
    "large_cap_dominance_by_day": [
        (day(0), 2 * B, 2 * B + 60, 200 * B / (2 * B + 60)),
        (day(1), None, B, None),
        (day(3), 10 * B, 10 * B, 100.0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(run_query, name):
    assert_rows(run_query(name, MARKET), EXPECTED[name])


def test_selections_handle_empty_lists_reversed_ranges_and_tier_override(run_query):
    empty_result = (0, *[None] * 6)
    cases = [
        ({}, (7, *ALL_MEASURES)),
        ({"coin_names": []}, empty_result),
        ({"tiers": []}, empty_result),
        ({"date_from": day(3), "date_to": day(0)}, empty_result),
        ({"date_from": day(1), "date_to": day(2)}, (2, *MONDAY_MEASURES)),
        ({"tiers": [MID, MID, None]}, (1, B, 1, None, "Twin", 2.0, 1200.0)),
        (
            {"coin_names": ["Twin", "Twin", "big", None], "is_weekend": True},
            (1, 30, None, 25.0, "Twin", 0.0, None),
        ),
    ]
    selections = [{"selection_id": i} | filters for i, (filters, _) in enumerate(cases)]
    result_df = run_query(
        "measures_by_selection",
        MARKET,
        report_selections=(selections, schemas.SELECTION),
    )
    assert_rows(result_df, [(i, *values) for i, (_, values) in enumerate(cases)])


def test_week_to_date_volume_spans_year_boundary(run_query):
    volumes = {0: 1, 1: None, 2: 10, 4: 100}
    rows = [
        make_quote("a", day_offset, total_volume=volume)
        for day_offset, volume in volumes.items()
    ]
    assert_rows(
        run_query("period_to_date_volume", rows * 2),
        [
            ("a", day(0), 1, 1, 1, 1),
            ("a", day(1), None, None, 1, 1),
            ("a", day(2), 10, 10, 11, 11),
            ("a", day(4), 100, 110, 100, 100),
        ],
    )


def test_month_over_month_uses_last_non_null_cap_and_change_is_null_after_gap(
    run_query,
):
    caps = {0: 5, 1: 0, 2: None, 3: 10, 34: 15, 93: 1}
    rows = [
        make_quote("a", day_offset, market_cap=cap) for day_offset, cap in caps.items()
    ]
    assert_rows(
        run_query("month_over_month_cap", rows),
        [
            ("a", dt.date(2024, 12, 1), day(1), 0, None, None),
            ("a", dt.date(2025, 1, 1), day(3), 10, 0, None),
            ("a", dt.date(2025, 2, 1), day(34), 15, 10, 50.0),
            ("a", dt.date(2025, 4, 1), day(93), 1, None, None),
        ],
    )

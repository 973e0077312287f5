"""Test each analysis against hand-computed results, covering ties, nulls and date gaps."""

import math

from tests.builders import BILLION, day, make_quote
from tests.compare import assert_rows


def history(coin_id, column, values, **fields):
    """Build a coin's quote rows from `values`, which maps day offsets to values of `column`."""
    return [
        make_quote(coin_id, day_offset, **{column: value}, **fields)
        for day_offset, value in values.items()
    ]


def price_history(coin_id, values, **fields):
    return history(coin_id, "current_price", values, **fields)


def market_cap_history(coin_id, values, **fields):
    return history(coin_id, "market_cap", values, **fields)


def test_top_coins_breaks_ties_by_id_and_sorts_null_caps_last(run_query):
    tied_rows = [make_quote(f"c{index:03}", 0, market_cap=5) for index in range(101)]
    rows = [
        *tied_rows,
        tied_rows[0],
        make_quote("a", 1),
        make_quote("b", 1, name="B", market_cap=0),
    ]
    assert_rows(
        run_query("top_coins_per_day", rows),
        [(day(0), index + 1, f"c{index:03}", None, 5, 1.0) for index in range(100)]
        + [(day(1), 1, "b", "B", 0, None), (day(1), 2, "a", None, None, None)],
    )


def test_turnover_includes_outranked_and_missing_coins_across_date_gap(run_query):
    rows = [make_quote(f"c{index:03}", 0, market_cap=5) for index in range(100)]
    rows += [make_quote(f"c{index:03}", 3, market_cap=5) for index in range(1, 100)]
    rows += [make_quote("a", 3, market_cap=5), make_quote("z", 3, market_cap=6)]
    movements = [
        ("z", "entered", 1),
        ("a", "entered", 2),
        ("c000", "left", 1),
        ("c099", "left", 100),
    ]
    expected = [
        (day(3), coin_id, day(0), movement, rank)
        for coin_id, movement, rank in movements
    ]
    assert_rows(run_query("top_list_turnover", rows), expected)


def test_top_movers_are_limited_to_ten_per_tier_and_direction(run_query):
    changes = dict.fromkeys("abcdefghijk", 1.0) | {
        "x": -1.0,
        "y": -9.0,
        "flat": 0.0,
        "void": None,
    }
    rows = [
        make_quote(c, 0, price_change_percentage_24h=change)
        for c, change in changes.items()
    ]
    rows.append(
        make_quote("mid", 0, market_cap=BILLION, price_change_percentage_24h=0.5)
    )
    assert_rows(
        run_query("daily_top_movers", rows),
        [
            *[
                (day(0), "Micro Cap", "gainer", rank, c, 1.0)
                for rank, c in enumerate("abcdefghij", 1)
            ],
            (day(0), "Micro Cap", "loser", 1, "y", -9.0),
            (day(0), "Micro Cap", "loser", 2, "x", -1.0),
            (day(0), "Mid Cap", "gainer", 1, "mid", 0.5),
        ],
    )


def test_tied_caps_share_rank_and_rank_change_uses_previous_load(run_query):
    rows = market_cap_history(
        "a", {0: 9, 2: 1}, market_cap_rank=7
    ) + market_cap_history("b", {0: 9, 3: 4})
    rows += market_cap_history("c", {0: 1, 2: 2, 3: 0})
    assert_rows(
        run_query("daily_cap_ranks", rows),
        [
            (day(0), "a", 1, 7, None),
            (day(0), "b", 1, None, None),
            (day(0), "c", 3, None, None),
            (day(2), "a", 2, 7, -1),
            (day(2), "c", 1, None, 2),
            (day(3), "b", 1, None, None),
            (day(3), "c", None, None, None),
        ],
    )


def test_listing_period_ends_only_when_coin_is_missing_from_loaded_date(run_query):
    rows = [make_quote("a", day_offset) for day_offset in (0, 0, 2, 4)] + [
        make_quote("b", 3)
    ]
    assert_rows(
        run_query("coin_listing_spells", rows),
        [
            ("a", day(0), day(2), 2, False),
            ("a", day(4), day(4), 1, True),
            ("b", day(3), day(3), 1, False),
        ],
    )


def test_tier_migration_spans_gaps_and_includes_self_transitions(run_query):
    rows = market_cap_history(
        "a", {0: None, 1: 5, 2: 0, 9: BILLION, 10: 1}
    ) + market_cap_history("once", {0: BILLION})
    assert_rows(
        run_query("tier_migration", rows),
        [
            ("Micro Cap", "Micro Cap", 2, 1, 2 / 3),
            ("Micro Cap", "Mid Cap", 1, 1, 1 / 3),
            ("Mid Cap", "Micro Cap", 1, 1, 1.0),
        ],
    )


def test_price_change_requires_price_on_exact_lookback_date(run_query):
    rows = price_history("a", {0: 2.0, 1: 3.0, 7: 1.0, 8: 0.0, 9: 5.0})
    rows += price_history("a", {30: 8.0}, price_change_percentage_7d_in_currency=1.5)
    assert_rows(
        run_query("price_changes_from_history", rows),
        [
            *[
                ("a", day(day_offset), None, None, None, None)
                for day_offset in (0, 8, 9)
            ],
            ("a", day(1), 50.0, None, None, None),
            ("a", day(7), None, -50.0, None, None),
            ("a", day(30), None, None, 300.0, 1.5),
        ],
    )


def test_rolling_stats_use_calendar_windows_and_skip_missing_days(run_query):
    rows = price_history("a", {0: 1.0, 1: 2.0, 2: 6.0, 3: None, 7: 4.0, 31: 8.0})
    assert_rows(
        run_query("rolling_price_stats", rows),
        [
            ("a", day(0), 1.0, 1.0, 0, None),
            ("a", day(1), 1.5, 1.5, 1, None),
            ("a", day(2), 3.0, 3.0, 2, math.sqrt(0.5)),
            ("a", day(7), 4.0, 3.25, 2, math.sqrt(0.5)),
            ("a", day(31), 8.0, 6.0, 1, None),
        ],
    )


def test_weekly_bar_spans_year_boundary_and_excludes_unpriced_days(run_query):
    rows = price_history("a", {0: 9.0})
    rows += price_history(
        "a", {1: 0.0, 2: 3.0, 3: 5.0, 5: 1.0, 6: 2.0, 7: None}, total_volume=10
    )
    assert_rows(
        run_query("weekly_price_bars", rows),
        [
            ("a", day(-6), 9.0, 9.0, 9.0, 9.0, 1, None),
            ("a", day(1), 3.0, 5.0, 1.0, 2.0, 4, 40),
        ],
    )


def test_max_drawdown_breaks_drawdown_and_peak_ties_by_earliest_date(run_query):
    rows = price_history(
        "twice", {0: 4.0, 1: 4.0, 2: 2.0, 3: 0.0, 5: 4.0, 6: 8.0, 7: 4.0}
    )
    rows += price_history("sunk", {0: 4.0, 1: 1.0}) + price_history(
        "rising", {0: 1.0, 1: 2.0}
    )
    assert_rows(
        run_query("coin_max_drawdown", [*rows, make_quote("unpriced", 0)]),
        [
            ("twice", 50.0, day(0), day(2), day(5)),
            ("sunk", 75.0, day(0), day(1), None),
            ("rising", 0.0, None, None, None),
        ],
    )


def test_forward_fills_between_first_and_last_valid_price(run_query):
    rows = price_history("a", {0: None, 1: 2.0, 2: 0.0, 4: 3.0, 5: None}) + [
        make_quote("unpriced", 1)
    ]
    assert_rows(
        run_query("daily_price_fill", rows),
        [
            ("a", day(1), 2.0, day(1), False),
            ("a", day(2), 2.0, day(1), True),
            ("a", day(3), 2.0, day(1), True),
            ("a", day(4), 3.0, day(4), False),
        ],
    )


def test_volume_spike_requires_three_times_median_and_seven_baseline_days(run_query):
    baseline = dict(enumerate([0, 1, 1, 1, 3, 3, 3, 2, None]))
    rows = history("spike", "total_volume", baseline | {30: 5})
    rows += history("at the limit", "total_volume", baseline | {31: 6})
    rows += history("too few days", "total_volume", baseline | {32: 99})
    rows += history("no median", "total_volume", dict.fromkeys(range(8), 0) | {8: 99})
    assert_rows(
        run_query("volume_spikes", rows),
        [
            ("spike", day(30), 5, 8, 1.5, 10 / 3),
            ("at the limit", day(31), 6, 7, 2.0, 3.0),
        ],
    )


def test_index_weights_returns_by_market_caps_of_previous_load(run_query):
    rows = price_history("a", {0: 1.0, 2: 2.0}, market_cap=3) + price_history(
        "b", {0: 2.0, 2: 1.0}, market_cap=1
    )
    rows += price_history("uncapped", {0: 1.0, 2: 9.0, 3: 1.0})
    assert_rows(
        run_query("cap_weighted_index", rows),
        [(day(0), 0, 0.0, 100.0), (day(2), 2, 0.625, 162.5), (day(3), 0, 0.0, 162.5)],
    )


def test_correlation_requires_twenty_overlapping_returns_and_nonzero_variance(
    run_query,
):
    rows = price_history("a", {n: 1.0 + n % 2 for n in range(21)})
    rows += price_history("b", {n: 2.0 - n % 2 for n in range(21)})
    rows += price_history("flat", dict.fromkeys(range(21), 1.0))
    rows += price_history("young", {n: float(n) for n in range(1, 21)})
    assert_rows(
        run_query("return_correlations", rows),
        [("a", "b", 20, -1.0), ("a", "flat", 20, None), ("b", "flat", 20, None)],
    )


def test_advance_decline_line_excludes_zero_and_null_changes(run_query):
    change_column = "price_change_percentage_24h"
    rows = history(
        "a",
        change_column,
        {0: 1.0, 2: -1.0},
        total_volume=3,
        current_price=2.0,
        ath=2.0,
    )
    rows += history(
        "b",
        change_column,
        {0: -1.0, 2: None},
        total_volume=1,
        current_price=2.0,
        ath=0.0,
    )
    rows += history("c", change_column, {0: 0.0, 3: 0.0}, total_volume=50)
    assert_rows(
        run_query("market_breadth", rows),
        [
            (day(0), 3, 1, 1, 1, 75.0, 0),
            (day(2), 2, 0, 1, 1, 0.0, -1),
            (day(3), 1, 0, 0, 0, None, -1),
        ],
    )


def test_attribution_components_sum_to_market_cap_change(run_query):
    rows = market_cap_history("a", {0: 100}, current_price=1.0) + market_cap_history(
        "a", {2: 180}, current_price=1.5
    )
    rows += (
        market_cap_history("unpriced", {0: 10, 2: 11})
        + market_cap_history("gone", {0: 7, 2: 0})
        + market_cap_history("new", {2: 5})
    )
    assert_rows(
        run_query("market_cap_attribution", rows),
        [
            (day(0), 117.0, 117.0, 0.0, 0.0, 117.0, 0.0),
            (day(2), 196.0, 79.0, 50.0, 31.0, 5.0, -7.0),
        ],
    )

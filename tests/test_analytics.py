"""Test analyses against Python references where SQL cannot express them or history is too short."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import accumulate

import pytest

from coinstrata.analytics import comovement, concentration, prices, sketches
from coinstrata.analytics.aliases import alias_groups
from coinstrata.analytics.series import build_coin_series
from tests.builders import day, make_df, make_quote
from tests.compare import assert_rows


def make_series(spark, rows):
    return build_coin_series(make_df(spark, rows))


@pytest.mark.parametrize("spans", [(12, 26), (2, 200)])
def test_ema_matches_recurrence_over_long_history(spark, spans):
    rng = random.Random(6)
    price_path = [10 ** rng.uniform(-9, 6) for _ in range(7000)]
    rows = [
        make_quote("a", 2 * step, current_price=price)
        for step, price in enumerate(price_path)
    ]
    rows += [
        make_quote("a", 1, current_price=0.0),
        make_quote("a", 3),
        make_quote("unpriced", 0),
    ]

    def compute_ema(span):
        alpha = 2 / (span + 1)
        return accumulate(
            price_path, lambda ema, price: alpha * price + (1 - alpha) * ema
        )

    result_df = prices.exponential_averages(make_series(spark, rows), spans).orderBy(
        "ingestion_date"
    )
    expected = zip(*map(compute_ema, spans), strict=True)
    assert_rows(result_df.drop("coin_id", "ingestion_date"), expected, ordered=True)


def test_ema_of_constant_price_is_exact(spark):
    series_df = make_series(
        spark,
        [make_quote("a", day_offset, current_price=0.1) for day_offset in range(50)],
    )
    assert {row[2:] for row in prices.exponential_averages(series_df).collect()} == {
        (0.1, 0.1)
    }


def reference_capped_weights(market_caps, max_weight):
    capped_indices = set()
    while True:
        uncapped_total = sum(
            cap for index, cap in enumerate(market_caps) if index not in capped_indices
        )
        scale = (1 - max_weight * len(capped_indices)) / uncapped_total
        overweight_indices = {
            index for index, cap in enumerate(market_caps) if cap * scale > max_weight
        }
        if overweight_indices <= capped_indices:
            return [min(max_weight, cap * scale) for cap in market_caps]
        capped_indices |= overweight_indices


def test_capped_weights_match_iterative_redistribution(spark):
    caps_by_day = [
        [2**power for power in range(62)],
        [10**9] * 3 + [1] * 40,
        [1, 1000],
        [7],
    ]
    rows = [
        make_quote(str(index), day_offset, market_cap=cap)
        for day_offset, caps in enumerate(caps_by_day)
        for index, cap in enumerate([*caps, 0, None])
    ]
    expected = [
        (day(day_offset), str(index), weight)
        for day_offset, caps in enumerate(caps_by_day)
        for index, weight in enumerate(reference_capped_weights(caps, 5 / len(caps)))
    ]
    assert_rows(
        concentration.capped_weights(make_series(spark, rows)).drop("raw_weight"),
        expected,
    )


def test_concentration_compares_90_pct_threshold_exactly(spark):
    caps_by_day = {0: [9 * 10**17, 10**17], 1: [9 * 10**17, 10**17 + 1]}
    rows = [
        make_quote(str(cap), n, market_cap=cap)
        for n, caps in caps_by_day.items()
        for cap in caps
    ]
    result_df = concentration.concentration(make_series(spark, rows))
    assert_rows(
        result_df.select("ingestion_date", "coins_for_90_pct"),
        [(day(0), 1), (day(1), 2)],
    )


def test_beta_is_null_when_market_return_is_constant(spark):
    rows = [
        make_quote("steady", n, current_price=2.0**n, market_cap=1) for n in range(25)
    ]
    rows += [make_quote("wild", n, current_price=1.0 + n % 3) for n in range(25)]
    betas_df = comovement.market_betas(make_series(spark, rows))
    assert_rows(betas_df, [("steady", 24, None, None), ("wild", 24, None, None)])


def test_beta_is_null_when_market_variance_is_only_rounding_error(spark):
    rows = []
    for pair_index in range(25):
        for step, price in enumerate([10.0, 11.0]):
            day_offset = 3 * pair_index + step
            rows.append(
                make_quote(
                    "steady",
                    day_offset,
                    current_price=price,
                    market_cap=3 + 7 * pair_index,
                )
            )
            rows.append(
                make_quote("wild", day_offset, current_price=price + pair_index)
            )
    betas_df = comovement.market_betas(make_series(spark, rows))
    assert_rows(betas_df, [("steady", 25, None, None), ("wild", 25, None, None)])


def test_aliases_link_transitively_without_matching_names_to_symbols(spark):
    labels = [
        ("a", "X", None),
        ("b", "X", "y"),
        ("c", "", "Y"),
        ("d", "Y", ""),
        ("e", "x", "X"),
    ]
    labels += [("f", "", None), ("c", "Renamed", None), ("g", "Renamed", " y")]
    rows = [
        make_quote(c, n, name=name, symbol=symbol)
        for n, (c, name, symbol) in enumerate(labels)
    ]
    expected = [(coin_id, "a", 4) for coin_id in "abcg"] + [(c, c, 1) for c in "def"]
    assert_rows(alias_groups(make_df(spark, rows)), expected)


def test_active_coin_estimates_are_within_five_percent(spark):
    rng = random.Random(8)
    coins_by_day = {0: {""}, 1: {"", " ", "A", "a"}}
    coins_by_day |= {
        n: {str(rng.randrange(n * 900)) for _ in range(2500)} for n in range(2, 44, 3)
    }
    rows = [
        {"id": c, "ingestion_date": day(n)}
        for n, coins in coins_by_day.items()
        for c in coins
    ]
    estimates_df = sketches.estimate_active_coins(
        make_df(spark, rows + rows[:500])
    ).orderBy("ingestion_date")
    for day_offset, row in zip(coins_by_day, estimates_df.collect(), strict=True):
        for window_days, estimate in zip((1, 7, 30, 1000), row[1:], strict=True):
            exact_count = len(
                set().union(
                    *(
                        ids
                        for n, ids in coins_by_day.items()
                        if 0 <= day_offset - n < window_days
                    )
                )
            )
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_quantile_estimates_are_input_values_within_one_percent_rank_error(spark):
    rng = random.Random(9)
    rows = [
        make_quote(
            str(index),
            day_offset,
            market_cap=rng.choice([0, None, int(rng.lognormvariate(15, 4))]),
            price_change_percentage_24h=rng.gauss(0, 5),
        )
        for day_offset, num_coins in enumerate([1, 7, 12_000])
        for index in range(num_coins)
    ]
    values = defaultdict(list)
    for metric in sketches.QUANTILE_METRICS:
        for row in rows:
            if row[metric] is not None:
                values[row["ingestion_date"], metric].append(row[metric])

    quantile_rows = sketches.daily_quantiles(
        make_series(spark, rows).repartition(5)
    ).collect()
    assert len(quantile_rows) == len(values) * len(sketches.PERCENTILES)
    for row in quantile_rows:
        sorted_values = sorted(values[row.ingestion_date, row.metric])
        min_rank = bisect_left(sorted_values, row.estimate) + 1
        max_rank = bisect_right(sorted_values, row.estimate)
        target_rank = len(sorted_values) * row.percent_level / 100
        tolerance = len(sorted_values) / 100 + 1
        assert row.value_count == len(sorted_values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )

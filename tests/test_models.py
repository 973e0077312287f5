"""Test models against NumPy reference results and check their accuracy on held-out days."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinstrata.analytics.series import (
    build_coin_series,
    day_range_window,
    get_latest_day,
)
from coinstrata.models.anomalies import anomaly_scores
from coinstrata.models.delisting import area_under_roc, backtest_delisting
from coinstrata.models.factors import factor_loadings
from coinstrata.models.features import safe_log, rolling_mean
from coinstrata.models.forecast import backtest_volume
from coinstrata.models.liquidity import fit_liquidity
from coinstrata.models.segments import FEATURES, segment_coins
from coinstrata.operators.dates import build_load_calendar
from coinstrata.sources.datasets import read_bronze
from coinstrata.specs import spec_sql
from tests.builders import day, make_df, make_quote
from tests.compare import assert_matches_sql, assert_rows


def make_trading_quote(coin_id, day_offset, market_cap, volume, change_pct):
    return make_quote(
        coin_id,
        day_offset,
        market_cap=market_cap,
        total_volume=volume,
        price_change_percentage_24h=change_pct,
    )


def perturb_values_after(bronze_df, cutoff_day):
    is_after_cutoff = F.unix_date("ingestion_date") > cutoff_day
    columns = [
        "total_volume",
        "market_cap",
        "current_price",
        "price_change_percentage_24h",
    ]
    return bronze_df.withColumns(
        {
            name: F.when(is_after_cutoff, F.col(name) * 7).otherwise(F.col(name))
            for name in columns
        }
    )


@pytest.mark.parametrize("days", [(-6, 0), (-28, -1)])
def test_rolling_mean_matches_sliding_window_average(spark, odd_dir, days):
    series_df = build_coin_series(read_bronze(spark, odd_dir))
    log_market_cap = safe_log("market_cap")
    assert_rows(
        series_df.select("coin_id", "day", rolling_mean(log_market_cap, *days)),
        series_df.select(
            "coin_id", "day", F.avg(log_market_cap).over(day_range_window(*days))
        ),
    )


def test_liquidity_coefficients_match_numpy_least_squares(spark):
    rng = random.Random(10)
    valid_samples = [
        (n, rng.randint(10**9, 9 * 10**9), rng.randint(1, 10**8), rng.gauss(0, 4))
        for n in range(200)
    ]
    invalid_samples = [(300, 10**9, 0, 1.0), (301, 10**9, 5, None), (302, None, 5, 1.0)]
    design_matrix = np.array(
        [[1, math.log(c), abs(m), day(n).weekday() > 4] for n, c, _, m in valid_samples]
    )
    target = np.log([volume for _, _, volume, _ in valid_samples])
    coefficients, [rss], *_ = np.linalg.lstsq(design_matrix, target, rcond=None)
    r_squared = float(1 - rss / (target.var() * len(target)))

    rows = [make_trading_quote("a", *row) for row in valid_samples + invalid_samples]
    fit_df = fit_liquidity(build_coin_series(make_df(spark, rows)))
    assert_rows(fit_df, [("Mid Cap", 200, *coefficients.tolist(), r_squared)])


def test_rank_deficient_liquidity_fits_are_null(spark):
    rows = [
        make_trading_quote("few", n, 10**10 + n * 10**9, n + 1, n * 0.5)
        for n in range(3)
    ]
    rows += [make_trading_quote("pegged", n, 10**9, n + 1, n * 0.1) for n in range(30)]
    rows += [
        make_trading_quote("tied", n, 10**8 + n**4, n + 1, 0.3 * (day(n).weekday() > 4))
        for n in range(30)
    ]
    rows += [
        make_trading_quote("flat", n, 100 + n * n, 1, n % 4 * 1.0) for n in range(30)
    ]
    null_fit = (None,) * 5
    assert_rows(
        fit_liquidity(build_coin_series(make_df(spark, rows))),
        [
            ("Large Cap", 3, *null_fit),
            ("Mid Cap", 30, *null_fit),
            ("Small Cap", 30, *null_fit),
            ("Micro Cap", 30, 0.0, 0.0, 0.0, 0.0, None),
        ],
    )


def test_factor_loadings_match_numpy_svd(spark):
    rng = random.Random(11)
    days = [day_offset for day_offset in range(120) if day_offset != 50]
    market_factor = [rng.gauss(0, 0.1) for _ in range(120)]
    prices = {
        (index, day_offset): math.exp(
            market_factor[day_offset] * (index - 8) / 6 + rng.gauss(0, 0.02)
        )
        for index in range(25)
        for day_offset in days
        if rng.random() < 0.9
    }
    returns = np.zeros((25, 120))
    counts = defaultdict(int)
    for (index, day_offset), price in prices.items():
        if previous_price := prices.get((index, day_offset - 1)):
            returns[index, day_offset] = np.clip(
                math.log(price / previous_price), -0.25, 0.25
            )
            counts[index] += 1
    loadings = returns @ np.linalg.svd(returns)[2][0]
    loadings *= np.sign(loadings.sum())

    rows = [
        make_quote(str(index), n, current_price=price)
        for (index, n), price in prices.items()
    ]
    bronze_df = make_df(
        spark,
        [*rows, make_quote("once", 3, current_price=1.0), make_quote("unpriced", 4)],
    )
    actual_df = factor_loadings(
        build_coin_series(bronze_df), build_load_calendar(bronze_df)
    )
    assert_rows(
        actual_df,
        [(str(i), counts[i], float(loading)) for i, loading in enumerate(loadings)],
    )


def test_segments_are_compact_and_assign_coins_to_nearest_centroid(spark, sample_dir):
    segments_df = segment_coins(build_coin_series(read_bronze(spark, sample_dir)))
    assert_matches_sql(
        segments_df.drop("segment"), spec_sql("coin_profiles"), sample_dir
    )

    rows = segments_df.collect()
    points = np.array([[row[name] for name in FEATURES] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (points**2).sum() / 2


def test_coins_with_identical_features_share_one_segment(spark):
    rows = [
        make_trading_quote(c, n, 1000, 10, 0.1)
        for i, c in enumerate("abc")
        for n in range(10 + i)
    ]
    segments_df = segment_coins(build_coin_series(make_df(spark, rows)))
    assert_rows(segments_df.select("segment"), [(0,)] * 3)


def test_forecast_beats_naive_baseline_without_data_leakage(spark, sample_dir):
    bronze_df = read_bronze(spark, sample_dir)
    latest_day = get_latest_day(bronze_df)
    backtest = backtest_volume(build_coin_series(bronze_df), latest_day)
    observed_df = backtest.forecasts.drop("predicted_log_volume")
    assert_matches_sql(observed_df, spec_sql("forecast_days"), sample_dir)

    actual, previous, predicted = np.array(
        [row[2:] for row in backtest.forecasts.collect()]
    ).T
    assert backtest.model_error == pytest.approx(
        np.sqrt(((actual - predicted) ** 2).mean())
    )
    assert backtest.repeat_error == pytest.approx(
        np.sqrt(((actual - previous) ** 2).mean())
    )
    assert backtest.model_error <= 0.95 * backtest.repeat_error

    def get_first_day_predictions(forecasts_df):
        first_day_df = forecasts_df.filter(
            F.unix_date("ingestion_date") == latest_day - 13
        )
        return first_day_df.select("coin_id", "predicted_log_volume")

    perturbed = backtest_volume(
        build_coin_series(perturb_values_after(bronze_df, latest_day - 14)), latest_day
    )
    assert_rows(
        get_first_day_predictions(perturbed.forecasts),
        get_first_day_predictions(backtest.forecasts),
    )


@pytest.mark.parametrize("days", [2, 16, 40])
def test_forecast_predicts_no_change_for_short_or_constant_history(spark, days):
    bronze_df = make_df(
        spark,
        [make_quote("a", day_offset, total_volume=100) for day_offset in range(days)],
    )
    forecasts_df = backtest_volume(
        build_coin_series(bronze_df), get_latest_day(bronze_df)
    ).forecasts
    assert_rows(
        forecasts_df.select("predicted_log_volume"),
        [(math.log(100),)] * min(days - 1, 14),
    )


def test_delisting_risk_ranks_delisted_coins_higher_without_data_leakage(
    spark, sample_dir
):
    bronze_df = read_bronze(spark, sample_dir)
    latest_day = get_latest_day(bronze_df)
    backtest = backtest_delisting(build_coin_series(bronze_df), latest_day)
    assert_matches_sql(
        backtest.scores.drop("risk"), spec_sql("delisting_outcomes"), sample_dir
    )

    scores = backtest.scores.collect()
    assert all(0 <= row.risk <= 1 for row in scores)
    positive_scores, negative_scores = (
        np.array([r.risk for r in scores if r.dropped_out == y]) for y in (1, 0)
    )
    auc = (1 + np.sign(positive_scores[:, None] - negative_scores).mean()) / 2
    assert auc >= 0.75
    assert backtest.area_under_roc == pytest.approx(auc, abs=1e-12)

    perturbed = backtest_delisting(
        build_coin_series(perturb_values_after(bronze_df, latest_day - 14)), latest_day
    )
    assert_rows(perturbed.scores, scores)


def test_delisting_risk_handles_null_inputs_and_no_positive_labels(spark):
    bronze_df = make_df(
        spark, [make_quote("a", day_offset) for day_offset in range(60)]
    )
    backtest = backtest_delisting(
        build_coin_series(bronze_df), get_latest_day(bronze_df)
    )
    assert [0 < row.risk < 0.1 for row in backtest.scores.collect()] == [True] * 14
    assert backtest.area_under_roc is None


def test_only_injected_errors_are_flagged_as_anomalies(spark):
    rng = random.Random(12)
    rows = {}
    for coin_id, volatility in {
        "pegged": 0.0,
        "calm": 0.01,
        "wild": 0.2,
        "crashed": 0.03,
    }.items():
        price = 1.0
        for day_offset in range(60):
            is_crash = coin_id == "crashed" and day_offset == 30
            price *= 0.2 if is_crash else math.exp(rng.gauss(0, volatility))
            rows[coin_id, day_offset] = make_quote(
                coin_id,
                day_offset,
                current_price=price,
                circulating_supply=1e9,
                market_cap=int(price * 1e9),
                total_volume=int(rng.lognormvariate(12, 0.2)),
            )
    rows["wild", 20]["total_volume"] *= 1000
    rows["calm", 59]["current_price"] *= 10
    rows["pegged", 5]["market_cap"] //= 2
    rows["new", 0] = make_quote(
        "new", 0, current_price=10.0, circulating_supply=100.0, market_cap=100
    )
    rows["blank", 0] = make_quote("blank", 0, current_price=0.0)

    scores_df = anomaly_scores(build_coin_series(make_df(spark, rows.values())))
    assert scores_df.filter(F.col("anomaly_score") >= 0).count() == len(rows)
    anomalies_df = scores_df.filter("is_anomaly")
    assert_rows(
        anomalies_df.select("coin_id", "ingestion_date"),
        [("wild", day(20)), ("calm", day(59)), ("pegged", day(5)), ("new", day(0))],
    )
    assert anomalies_df.filter("coin_id = 'wild'").first().strongest_signal == "volume"


def test_range_signal_flags_isolated_outlier_but_not_adjacent_day(spark):
    prices = dict.fromkeys(range(30), 1.0) | {40: 10.0, 50: 10.0, 51: 1.0}
    rows = [
        make_quote("a", n, current_price=p, low_24h=0.9, high_24h=1.1)
        for n, p in prices.items()
    ]
    anomalies_df = anomaly_scores(build_coin_series(make_df(spark, rows))).filter(
        "is_anomaly"
    )
    assert_rows(
        anomalies_df.select("ingestion_date", "strongest_signal"),
        [(day(40), "range"), (day(50), "range")],
    )


def test_auc_is_exact_for_near_zero_risk_scores(spark):
    rows = [(1e-9, False), (2e-9, False), (2e-9, True), (3e-9, True)]
    scores_df = spark.createDataFrame(rows, "risk double, dropped_out boolean")
    assert area_under_roc(scores_df) == 0.875


@pytest.mark.parametrize("days", [2, 150])
def test_factor_loading_is_zero_for_constant_prices(spark, days):
    bronze_df = make_df(
        spark,
        [make_quote("a", day_offset, current_price=1.0) for day_offset in range(days)],
    )
    assert_rows(
        factor_loadings(build_coin_series(bronze_df), build_load_calendar(bronze_df)),
        [("a", days - 1, 0.0)],
    )

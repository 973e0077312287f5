import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from coinstrata import schemas
from coinstrata.functions import market, numbers
from coinstrata.functions.calendar import calendar_attributes, week_start
from coinstrata.functions.instants import parse_instant, utc_date, utc_midnight
from tests.builders import day, make_df, timestamp_at
from tests.compare import assert_rows


def assert_maps(spark, function, input_type, cases):
    df = make_df(
        spark,
        [{"value": value} for value in cases],
        schemas.build_schema(value=input_type),
    )
    assert_rows(
        df.select("value", function(F.col("value"))), cases.items(), ordered=True
    )


def utc(*fields):
    return dt.datetime(*fields, tzinfo=dt.timezone.utc)


def test_parse_instant_accepts_iso_8601_formats(spark):
    cases = {
        "2024-12-10T05:59:03.570Z": utc(2024, 12, 10, 5, 59, 3, 570_000),
        "2024-12-10T05:59:03,5Z": utc(2024, 12, 10, 5, 59, 3, 500_000),
        "2024-12-10T05:59:03.123456789Z": utc(2024, 12, 10, 5, 59, 3, 123_456),
        "1999-12-31T23:59:59.999Z": utc(1999, 12, 31, 23, 59, 59, 999_000),
        "2024-12-10T05:59:03+02:00": utc(2024, 12, 10, 3, 59, 3),
        "2024-12-10T22:00:00.5-0530": utc(2024, 12, 11, 3, 30, 0, 500_000),
        "2024-12-10T05:59+02": utc(2024, 12, 10, 3, 59),
        "  2024-12-10 05:59:03 ": utc(2024, 12, 10, 5, 59, 3),
        "2024-03-10T02:30:00": utc(2024, 3, 10, 2, 30),
        "20241210T055903Z": utc(2024, 12, 10, 5, 59, 3),
        "2024-02-29": utc(2024, 2, 29),
    }
    assert_maps(spark, parse_instant, schemas.STRING, cases)


def test_parse_instant_returns_null_for_malformed_input(spark):
    # These values are intentionally malformed.
    malformed = [None, "", "None", "now", "2024", "05:59:03", "2024-1-5", "1733810343"]
    malformed += ["2025-02-29T00:00:00.000Z", "2025-13-41T25:61:00.000Z"]
    malformed += ["0000-01-01T00:00:00.000Z", "2024-12-10T05:59:03.57NZ"]
    malformed += ["2024-12-10T05:59:03 Europe/Paris", "2024-12-10T05:59:03+25:00"]
    assert_maps(spark, parse_instant, schemas.STRING, dict.fromkeys(malformed))


def test_date_and_midnight_conversions_use_utc(spark):
    cases = {timestamp_at(0, 0): day(0), timestamp_at(0, 23.999): day(0)}
    cases[utc(1969, 12, 31, 23, 59, 59, 999_999)] = dt.date(1969, 12, 31)
    assert_maps(spark, utc_date, schemas.TIMESTAMP, cases)
    assert_maps(spark, utc_midnight, schemas.DATE, {day(3): timestamp_at(3, 0)})


def test_calendar_attributes_use_iso_week_and_calendar_year(spark):
    dates_df = make_df(
        spark,
        [{"date": day(0)}, {"date": day(1)}],
        schemas.build_schema(date=schemas.DATE),
    )
    assert_rows(
        dates_df.select(*calendar_attributes(F.col("date")).values()),
        [
            (20241229, 2024, 4, 12, "December", 52, 1, "Sunday", True),
            (20241230, 2024, 4, 12, "December", 1, 2, "Monday", False),
        ],
    )
    assert_maps(
        spark,
        week_start,
        schemas.DATE,
        {day(0): day(-6), day(1): day(1), day(5): day(1)},
    )


def test_to_integer_rounds_half_even_and_returns_null_for_invalid_input(spark):
    cases = {
        "2.5": 2,
        "3.5": 4,
        "-2.5": -2,
        "2.500001": 3,
        " +12 ": 12,
        "1e3": 1000,
        ".5": 0,
    }
    cases |= {"9007199254740993": 9007199254740993, "9223372036854775807.4": 2**63 - 1}
    cases |= {"1e-999999999": 0}
    cases |= {
        "2.5000000000000000001": 3,
        "3.4999999999999999999": 3,
        "2.50000000000000000000": 2,
    }
    cases |= {"-025000000000000000001e-19": -3, ".49999999999999999999": 0}
    cases |= {"-3.4999999999999999999": -3, "0.50000000000000000001": 1}
    cases |= dict.fromkeys(
        ["n/a", "", None, "NaN", "1_000", "12d", "9223372036854775808", "1e999"]
    )
    assert_maps(
        spark,
        lambda text: numbers.to_integer(text, schemas.LONG),
        schemas.STRING,
        cases,
    )
    int_cases = {"2147483647": 2**31 - 1, "2147483647.5": None}
    assert_maps(
        spark,
        lambda text: numbers.to_integer(text, schemas.INT),
        schemas.STRING,
        int_cases,
    )


def test_round_half_up_matches_decimal_arithmetic(spark):
    rng = random.Random(1)
    values = [thousandths / 1000 for thousandths in range(-3000, 3000)]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-6, 14) for _ in range(3000)]
    cases = {
        x: float(Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for x in values
    }
    df = make_df(
        spark, [{"x": x} for x in cases], schemas.build_schema(x=schemas.DOUBLE)
    )
    assert dict(df.select("x", numbers.round_half_up(F.col("x"), 2)).collect()) == cases


def test_exact_mean_has_no_float_error_at_rounding_midpoint(spark):
    rows = [{"x": x} for x in [0.01, 0.06] * 500]
    df = make_df(spark, rows, schemas.build_schema(x=schemas.DOUBLE)).repartition(7)
    assert df.agg(numbers.exact_mean(F.col("x"), 2)).first()[0] == 0.035


def test_market_cap_tier_lower_bounds_are_inclusive(spark):
    cases = {
        10**10: "Large Cap",
        10**10 - 1: "Mid Cap",
        10**9: "Mid Cap",
        10**9 - 1: "Small Cap",
    }
    cases |= {10**8: "Small Cap"} | dict.fromkeys([10**8 - 1, 0, -1, None], "Micro Cap")
    assert_maps(spark, market.market_cap_category, schemas.LONG, cases)


def test_ratio_is_null_for_zero_or_null_denominator(spark):
    cases = {8.0: 12.5, 0.0: None, None: None}
    assert_maps(
        spark,
        lambda ath: market.price_vs_ath_pct(F.lit(1.0), ath),
        schemas.DOUBLE,
        cases,
    )


def test_normalize_symbol_uppercases_unicode_and_preserves_whitespace(spark):
    cases = {" btc ": " BTC ", "straße": "STRASSE", "λé": "ΛÉ", None: None}
    assert_maps(spark, market.normalize_symbol, schemas.STRING, cases)

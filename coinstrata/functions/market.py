"""Business definitions of the coin metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinstrata.functions.numbers import safe_divide, round_half_up

# Minimum market cap in USD for each tier. Anything below the lowest threshold is micro cap.
LARGE_CAP = "Large Cap"
TIER_THRESHOLDS = {
    LARGE_CAP: 10_000_000_000,
    "Mid Cap": 1_000_000_000,
    "Small Cap": 100_000_000,
}
MICRO_CAP = "Micro Cap"

# Decimal places to which the stored ratios are rounded.
PRICE_VS_ATH_PLACES = 2
TURNOVER_PLACES = 4
DOMINANCE_PLACES = 4


def market_cap_category(market_cap: Column) -> Column:
    """Return the market cap tier. A null market cap defaults to the smallest tier."""
    tier_cases = [
        F.when(market_cap >= threshold, tier)
        for tier, threshold in TIER_THRESHOLDS.items()
    ]
    return F.coalesce(*tier_cases, F.lit(MICRO_CAP))


def normalize_symbol(symbol: Column) -> Column:
    """Uppercase a ticker. Leading and trailing spaces are significant and are preserved."""
    return F.upper(symbol)


def price_vs_ath_pct(price: Column, all_time_high: Column) -> Column:
    """Return the price as a percentage of the all-time high, where 100 means at the high."""
    return round_half_up(safe_divide(price, all_time_high) * 100, PRICE_VS_ATH_PLACES)


def volume_to_market_cap_ratio(volume: Column, market_cap: Column) -> Column:
    """Return daily trading volume as a fraction of market cap."""
    return round_half_up(safe_divide(volume, market_cap), TURNOVER_PLACES)


def dominance_pct(market_cap: Column, total_market_cap: Column) -> Column:
    """Return a coin's market cap as a percentage of the total."""
    return round_half_up(
        safe_divide(market_cap, total_market_cap) * 100, DOMINANCE_PLACES
    )


def in_billions(amount: Column) -> Column:
    """Convert an amount to billions, rounded to two decimal places."""
    return F.round(amount.cast("double") / 1e9, 2)

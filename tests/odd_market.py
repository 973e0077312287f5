"""Synthetic edge-case market data: nulls, ties, negative amounts, duplicates and malformed text."""

import datetime as dt
import random
from pathlib import Path

from coinstrata import schemas
from tests.builders import day, timestamp_at, make_quote, make_response, write_rows

DELIVERY_SCHEMA = schemas.build_schema(
    schemas.BRONZE, fully_diluted_valuation=schemas.LONG
)

_LOADED_DAYS = [
    day_offset for day_offset in range(-30, 8) if day_offset not in (-20, -19, 3)
]
_DELIVERED_DAYS = [-40, -19, 0, 7, 9]
_SWEEP_DAYS = (-5, -4)
_DAY_WITHOUT_CAPS, _DAY_OF_ZERO_CAPS = -30, -10
# The two non-ASCII ids sort in opposite orders by code point and by UTF-16 code unit.
_COINS = ["hot", "pegged", "", " ", "Coin", "coin", "coin ", "Ａ", "\U0001f680"] + [
    f"plain-{index}" for index in range(12)
]
_SHARED_NAMES = ["Twin", "twin", "Twin ", "Café", "Café", "", 'it\'s "quoted"\t']
_TIERS = ["Large Cap", "Mid Cap", "Small Cap", "Micro Cap"]
_INVALID_TIMESTAMPS = [None, "", "n/a", "2024", "05:59:03", "2025-02-30T00:00:00.000Z"]


def write_edge_case_dataset(output_dir: Path, seed: int = 7) -> None:
    """Write each input table as a directory of Parquet part files."""
    rng = random.Random(seed)
    incoming_rows = [
        row | {"fully_diluted_valuation": rng.choice([None, 5, 10**12])}
        for row in _generate_quotes(rng, _DELIVERED_DAYS)
    ]
    tables = {
        "bronze_prices": (
            _add_duplicates(rng, _generate_quotes(rng, _LOADED_DAYS)),
            schemas.BRONZE,
        ),
        "incoming_prices": (_add_duplicates(rng, incoming_rows), DELIVERY_SCHEMA),
        "market_responses": (_generate_responses(rng), schemas.RESPONSE),
        "stored_coins": (_generate_stored_coins(rng), schemas.DIM_COIN),
        "layer_loads": (_generate_load_log(rng), schemas.LOAD_LOG),
        "report_selections": (_generate_selections(rng), schemas.SELECTION),
    }
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            write_rows(
                output_dir / f"{name}.parquet" / f"{part}.parquet",
                rows[part::3],
                schema,
            )


def _generate_quotes(rng: random.Random, day_offsets: list[int]) -> list[dict]:
    rows = []
    for day_offset in day_offsets:
        extra_coin_ids = (
            [f"dust-{index}" for index in range(110)]
            if day_offset in _SWEEP_DAYS
            else []
        )
        for coin_id in [*_COINS, f"only-on-{day_offset}", *extra_coin_ids]:
            num_loads = (
                12 if coin_id == "hot" else rng.choices([0, 1, 2], [1, 16, 3])[0]
            )
            rows += [
                _generate_quote(rng, coin_id, day_offset, 6 + i)
                for i in range(num_loads)
            ]
    return rows


def _generate_quote(
    rng: random.Random, coin_id: str, day_offset: int, hour: int
) -> dict:
    values = {
        field.name: rng.choice([0.0, -0.0, 2.5, -2.5, round(rng.uniform(-9, 99), 3)])
        for field in schemas.PAYLOAD
        if field.dataType == schemas.DOUBLE
    }
    tier_threshold = 10 ** rng.randint(8, 10)
    values |= {
        "name": (
            rng.choice(_SHARED_NAMES) if rng.random() < 0.05 else f"Name {coin_id[-2:]}"
        ),
        "symbol": rng.choice(["", "жx", "ЖX"]) if rng.random() < 0.02 else coin_id,
        "current_price": rng.choices(
            [0.0, -1.0, 1.005, rng.uniform(1, 3)], [1, 1, 9, 60]
        )[0],
        "ath": rng.choice([0.0, 1.005, 2.0, 8.0, 100.0]),
        "market_cap": rng.choice(
            [
                0,
                -5,
                tier_threshold,
                tier_threshold - 1,
                rng.randint(1, tier_threshold**2 // 10**8),
            ]
        ),
        "market_cap_rank": rng.randint(1, 9),
        "total_volume": rng.choice([0, 1_000, 3_000, int(rng.lognormvariate(8, 2))]),
    }
    values = {name: value for name, value in values.items() if rng.random() > 0.04}
    if coin_id == "pegged":
        values["current_price"] = 1.0
    if day_offset in (_DAY_WITHOUT_CAPS, _DAY_OF_ZERO_CAPS):
        values["market_cap"] = None if day_offset == _DAY_WITHOUT_CAPS else 0
    return make_quote(
        coin_id,
        day_offset,
        hour,
        last_updated=_generate_quote_time(rng, day_offset),
        **values,
    )


def _generate_quote_time(rng: random.Random, day_offset: int) -> str | None:
    timestamp = timestamp_at(day_offset, rng.choice([-50, -18, 0.25, 5, 5, 5.5, 30]))
    valid_timestamps = [
        f"{timestamp:%Y-%m-%dT%H:%M:%S}.000Z",
        f"{timestamp:%Y-%m-%dT%H:%M:%S}.250Z",
        f" {timestamp:%Y-%m-%dT%H:%M:%S} ",
        timestamp.astimezone(dt.timezone(dt.timedelta(hours=-5))).isoformat(),
    ]
    return rng.choice(_INVALID_TIMESTAMPS if rng.random() < 0.15 else valid_timestamps)


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)


def _generate_responses(rng: random.Random) -> list[dict]:
    def make_page(page: int, **overrides: object) -> list[dict]:
        quotes = (_generate_quote(rng, coin_id, 8, 6) for coin_id in _COINS[page::4])
        payloads = (
            {name: row[name] for name in schemas.PAYLOAD.names} for row in quotes
        )
        return [
            {"extra": {"id": "inner"}, **payload, **overrides} for payload in payloads
        ]

    responses = []
    for day_offset, hour in [
        (7, 20),
        (3, 6),
        (8, 1),
        (8, 6),
        (8, 23.99),
        (9, 0),
        (10, 6),
    ]:
        bodies = [
            None,
            "",
            "[]",
            "<html>",
            "[1]",
            "[null]",
            '[{"id": "cut',
            make_page(0)[0],
        ]
        bodies += [[{"id": "bare"}], make_page(0, ath="high", low_24h=True)]
        if (day_offset, hour) not in [(8, 1), (10, 6)]:
            bodies += [
                make_page(0),
                make_page(1, market_cap=2.5, total_volume="n/a", tags=["a"]),
            ]
            bodies += [
                make_page(
                    2, current_price=" 1e-3 ", market_cap_rank="3.5", verified=False
                )
            ] * 2
        responses += [(body, day_offset, hour, 200) for body in bodies]
        responses += [
            (make_page(3), day_offset, hour, status) for status in (None, 400, 503)
        ]
    return [
        make_response(response_id, *fields)
        for response_id, fields in enumerate(responses)
    ]


def _generate_stored_coins(rng: random.Random) -> list[dict]:
    defaults = {"max_supply": 0.0, "total_supply": 0.0}
    return [
        {
            "coin_id": coin_id,
            "name": "Old",
            "market_cap_category": rng.choice(_TIERS),
            **defaults,
        }
        for coin_id in [*_COINS[::2], "retired"]
    ]


def _generate_load_log(rng: random.Random) -> list[dict]:
    return [
        {
            "load_id": load_id,
            "layer": rng.choice(["bronze", "silver", "gold", "Gold"]),
            "ingestion_date": day(rng.randint(-33, 9)) if load_id % 20 else None,
            "status": rng.choice(["Succeeded", "succeeded", "Failed", "InProgress"]),
            "started_at": timestamp_at(10, rng.randint(0, 2)),
            "error_text": rng.choice([None, "timed out"]),
        }
        for load_id in range(300)
    ]


def _generate_selections(rng: random.Random) -> list[dict]:
    names = [
        *_SHARED_NAMES,
        "Name ot",
        "Name in",
        "Name -1",
        "Name -2",
        "unknown",
        None,
    ]

    def randomly_nullify(value: object) -> object:
        return value if rng.random() < 0.4 else None

    return [
        {
            "selection_id": selection_id,
            "coin_names": randomly_nullify(rng.choices(names, k=rng.randint(0, 9))),
            "tiers": randomly_nullify(
                rng.choices([*_TIERS, "mid cap", None], k=rng.randint(0, 4))
            ),
            "date_from": randomly_nullify(day(rng.randint(-45, 10))),
            "date_to": randomly_nullify(day(rng.randint(-25, 15))),
            "is_weekend": randomly_nullify(rng.random() < 0.5),
        }
        for selection_id in range(60)
    ]

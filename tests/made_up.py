"""Synthetic test data: fictional tickers and prices, some deliberately corrupted."""

import json
import random
from datetime import datetime, time, timedelta, timezone
from itertools import count
from pathlib import Path

from oddtape import tables
from tests.support import day, write_input_file

NIGHTLY_FETCH_TIME = datetime(2026, 6, 1, 21)

_TICKERS = {
    "eua": [
        "AAA",
        "aaa",
        "AAA ",
        "BB-B",
        "C_C",
        "",
        "Ａ",
        "\U0001d400",
        "HALT",
        "FUND",
        "ZZ",
    ],
    "brasil": ["AÇÃO3", "BBBB4", "CCCC3", "DDDD11", "MOVE3"],
    "EUA": ["X1", "X2", "X3"],
    "": ["LONE"],
}


def make_weekdays(num_days: int) -> list:
    return [day(offset // 5 * 7 + offset % 5) for offset in range(num_days)]


def make_bar_version(
    market, ticker, date, close, bar_id, fetched_at=NIGHTLY_FETCH_TIME, volume=100
) -> tuple:
    """Build a `stock_bars` row."""
    return market, ticker, date, close, close, close, close, volume, bar_id, fetched_at


def generate_random_walk(rng: random.Random, num_steps: int) -> list[float]:
    closes = [rng.uniform(5, 200)]
    while len(closes) < num_steps:
        closes.append(
            closes[-1] * (1 + rng.gauss(0, 0.12 if rng.random() < 0.04 else 0.015))
        )
    return [round(close, 2) for close in closes]


def make_edge_case_versions() -> tuple[list[tuple], list[tuple]]:
    """Return stored versions and updates with gaps, invalid prices, ties, duplicates and market changes."""
    rng = random.Random(7)
    ids = count(1)
    dates = make_weekdays(75)
    stored, updates = [], []
    for market, tickers in _TICKERS.items():
        for ticker in tickers:
            closes = generate_random_walk(rng, len(dates))
            if ticker == "HALT":
                closes[20:40], closes[54:] = [closes[20]] * 20, [closes[54]] * 21
            if ticker == "BB-B":
                closes[25], closes[50] = None, closes[50] * 10_000
            if ticker == "BBBB4":
                closes[30] = 0.0
            for day_index, (date, close) in enumerate(zip(dates, closes)):
                listing_market = (
                    "eua" if ticker == "MOVE3" and day_index >= 45 else market
                )
                fetched_at = datetime.combine(date, time(21))
                bar = make_bar_version(
                    listing_market, ticker, date, close, next(ids), fetched_at
                )
                is_late = ticker != "HALT" and rng.random() < 0.02
                (updates if day_index >= 70 or is_late else stored).append(bar)
    for bar in rng.sample(stored, 60):
        close = rng.choice([bar[6], round((bar[6] or 1) * 1.01, 2)])
        fetched_at = bar[9] + timedelta(days=rng.choice([-1, 0, 3, 200]))
        if bar[1] != "HALT":
            rng.choice([stored, updates]).append(
                make_bar_version(*bar[:3], close, next(ids), fetched_at)
            )
    for poll_index in range(300):
        polled_at = datetime.combine(dates[33], time(14, poll_index // 100))
        close = rng.choice([9.0, 9.5])
        stored.append(
            make_bar_version("eua", "FUND", dates[33], close, next(ids), polled_at)
        )
    stored += rng.sample(stored, 30)
    stored += [
        make_bar_version("eua", "AAA", None, 5.0, next(ids)),
        make_bar_version("eua", "ZZ", day(5), 50.0, next(ids), volume=-1),
    ]
    updates += rng.sample(stored, 10) + rng.sample(updates, 10)
    updates += [
        make_bar_version(
            "eua",
            "aaa",
            dates[60],
            None,
            next(ids),
            NIGHTLY_FETCH_TIME + timedelta(400),
        ),
        make_bar_version(
            "brasil",
            "LONE",
            dates[40],
            3.0,
            next(ids),
            NIGHTLY_FETCH_TIME + timedelta(400),
        ),
        make_bar_version("brasil", "NEW3", dates[74], 1.0, next(ids)),
        make_bar_version("brasil", "NEW3", None, 1.0, next(ids)),
    ]
    rng.shuffle(stored)
    rng.shuffle(updates)
    return stored, updates


def to_epoch_seconds(date, hour: int = 13) -> int:
    return int(datetime.combine(date, time(hour), timezone.utc).timestamp())


def make_json_payload(bars: object, *extra_results: object) -> str:
    return json.dumps(
        {"results": [{"data": {"historicalDataPrice": bars}}, *extra_results]}
    )


def write_feed_inputs(source: Path, num_days: int = 30) -> None:
    """Write ticker lists and both raw feeds. `BOTH` is in both markets and the last day is duplicated."""
    rng = random.Random(11)
    dates = make_weekdays(num_days)
    dates.append(dates[-1])
    brazil_tickers = ["A3", "B3", "C3", "D3", "BOTH"]
    us_tickers = ["A", "B", "C", "BOTH"]
    tickers_by_market = {
        "brasil": [*brazil_tickers, "GONE3"],
        "eua": [*us_tickers, "GONE"],
    }
    write_input_file(
        source, tables.TICKER_LISTS, [(1, json.dumps(tickers_by_market)), (2, None)]
    )
    responses = [(99, "GONE3", NIGHTLY_FETCH_TIME, 502, "<html>")]
    for response_id, ticker in enumerate(brazil_tickers):
        bars = [
            {"date": to_epoch_seconds(d), "close": c}
            for d, c in zip(dates, generate_random_walk(rng, len(dates)))
        ]
        responses.append(
            (
                response_id,
                ticker,
                NIGHTLY_FETCH_TIME,
                200,
                make_json_payload([*bars, {"close": 1}]),
            )
        )
    write_input_file(source, tables.FEED_RESPONSES, responses)
    rows = zip(dates, *(generate_random_walk(rng, len(dates)) for _ in us_tickers))
    header = ["Date", *(f"Close_{ticker}" for ticker in us_tickers)]
    panel_csv = "\n".join(",".join(map(str, row)) for row in [header, *rows])
    write_input_file(
        source,
        tables.PANEL_DOWNLOADS,
        [(1, NIGHTLY_FETCH_TIME, panel_csv), (2, NIGHTLY_FETCH_TIME, "")],
    )

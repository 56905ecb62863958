"""End-to-end nightly pipeline tests that replay synthetic responses, some deliberately invalid."""

import json
import random
from functools import partial

import pytest

from oddtape import tables
from oddtape.errors import EmptyTableError
from oddtape.plans import fetch, night, refresh
from oddtape.queries import feeds
from oddtape.sources.inputs import read_input
from oddtape.sources.replies import build_recorded_services
from tests.made_up import to_epoch_seconds, make_json_payload, generate_random_walk
from tests.support import day, make_df, write_input_file, collect_sorted_tuples


def make_closes_payload(*closes):
    return make_json_payload(
        [{"date": to_epoch_seconds(day(n)), "close": c} for n, c in enumerate(closes)]
    )


def make_panel_csv(**closes):
    header = ",".join(f"Close_{ticker}" for ticker in closes)
    cells = ",".join(closes.values())
    return f"Date,{header}\n{day(0)},{cells}\n"


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("night")
    rng = random.Random(4)
    tickers_by_market = {
        "brasil": ["A3", "B3", "C3", "LATE3", "MUTE3"],
        "eua": ["A", "B", "C"],
        "EUA": ["X"],
    }
    write_input_file(
        source_dir, tables.TICKER_LISTS, [(1, json.dumps(tickers_by_market))]
    )
    responses = [
        ("brasil", ["A3"], 3, 1, 200, make_closes_payload(99)),
        (
            "brasil",
            ["A3"],
            3,
            1,
            500,
            make_closes_payload(*generate_random_walk(rng, 19), 1),
        ),
        ("brasil", ["A3"], 3, 2, 200, make_closes_payload(99)),
        ("brasil", ["B3"], 3, 1, 200, make_closes_payload(99)[:-1]),
        ("brasil", ["B3"], 6, 1, 200, make_closes_payload(99)),
        (
            "brasil",
            ["B3"],
            3,
            2,
            200,
            make_closes_payload(*generate_random_walk(rng, 19), 2),
        ),
        (
            "brasil",
            ["C3"],
            3,
            3,
            200,
            make_closes_payload(*generate_random_walk(rng, 19), 3),
        ),
        ("brasil", ["LATE3"], 3, 4, 200, make_closes_payload(99)),
        ("brasil", ["UNLISTED3"], 3, 1, 200, make_closes_payload(99)),
        ("brasil", None, 3, 1, None, None),
        ("eua", ["A", "A", "B", None], 12, 1, 200, make_panel_csv(A="1", C="99")),
        ("eua", ["A", "B"], 12, 2, 200, make_panel_csv(A="99", B="")),
        ("eua", ["C"], 3, 1, 200, make_panel_csv(C="99")),
    ]
    write_input_file(
        source_dir,
        tables.SERVICE_REPLIES,
        [(response_id, *row) for response_id, row in enumerate(responses)],
    )
    return str(source_dir)


def test_uses_first_valid_response_per_ticker_within_three_attempts(spark, source):
    report_df = feeds.nightly_fetch_refresh(spark, source)
    assert collect_sorted_tuples(report_df.drop("anomalies")) == [
        ("brasil", "A3", 1, True, 20, 20, 5, day(19), 1),
        ("brasil", "B3", 2, True, 20, 20, 5, day(19), 2),
        ("brasil", "C3", 3, True, 20, 20, 5, day(19), 3),
        ("brasil", "LATE3", 3, False, 0, 0, 0, None, None),
        ("brasil", "MUTE3", 3, False, 0, 0, 0, None, None),
        ("eua", "A", 1, True, 1, 1, 0, day(0), 1),
        ("eua", "B", 2, True, 1, 1, 0, day(0), None),
        ("eua", "C", 3, False, 0, 0, 0, None, None),
    ]
    assert collect_sorted_tuples(report_df.groupBy().sum("anomalies")) == [(1,)]


def test_standalone_fetch_returns_same_bars_as_nightly_run(spark, source):
    last_closes_df = feeds.fetch_live_history(spark, source).filter(
        "market = 'eua' OR close < 4"
    )
    expected = [("A", 1), ("A3", 1), ("B", None), ("B3", 2), ("C3", 3)]
    assert collect_sorted_tuples(last_closes_df, "ticker", "close") == expected


def test_unresponsive_feed_fails_nightly_run_despite_previous_downloads(
    spark, source, warehouse, tmp_path, monkeypatch
):
    retry_delays = []
    monkeypatch.setattr(fetch, "sleep", retry_delays.append)
    previous_downloads_df = make_df(
        spark, tables.RAW_DOWNLOADS.schema, [(1, None, make_panel_csv(A="1"), ["A"])]
    )
    warehouse.replace(tables.RAW_DOWNLOADS, previous_downloads_df)
    services = build_recorded_services(
        make_df(spark, tables.SERVICE_REPLIES.schema, [])
    )
    read_ticker_lists = partial(read_input, spark, source, tables.TICKER_LISTS)
    stages = night.build_fetch_and_refresh_stages(
        warehouse, warehouse, read_ticker_lists, services
    )[1:]

    with pytest.raises(EmptyTableError):
        refresh.run_stages(spark, stages, refresh.Journal(spark, tmp_path))

    assert retry_delays == [300, 300] and not warehouse.exists(tables.WIDE_BARS)
    outcomes = collect_sorted_tuples(
        warehouse.read(tables.WIDE_OUTCOMES), "ticker", "attempts", "fetched"
    )
    assert outcomes == [(ticker, 3, False) for ticker in "ABC"]

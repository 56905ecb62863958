"""Fetching from quote services. The services, responses and token are all fake."""

import io
from email.message import Message
from urllib.error import HTTPError
from urllib.response import addinfourl

import pandas as pd
import pytest

from oddtape import tables
from oddtape.kernels import quote_clients
from oddtape.kernels.quote_clients import PanelClient, UrlClient
from oddtape.plans.fetch import fetch_history, read_landing_bars
from oddtape.sources.inputs import read_input
from tests.made_up import to_epoch_seconds, make_json_payload
from tests.support import day, make_df, collect_sorted_tuples


@pytest.mark.parametrize(
    ("statuses", "answer"),
    [
        ([None, 429, 200], (200, "body")),
        ([404], (404, "refused")),
        ([503, 503, 503], (503, "refused")),
        ([None, None, None], (None, None)),
    ],
)
def test_retries_only_transient_failures(monkeypatch, statuses, answer):
    requests = []

    def fake_urlopen(request, timeout):
        status = statuses[len(requests)]
        requests.append(request)
        if status is None:
            raise TimeoutError
        if status != 200:
            raise HTTPError(
                request.full_url, status, "", Message(), io.BytesIO(b"refused")
            )
        return addinfourl(io.BytesIO(b"body"), Message(), request.full_url, status)

    monkeypatch.setattr(quote_clients, "urlopen", fake_urlopen)
    monkeypatch.setenv("QUOTE_TOKEN", "made-up-token")
    url = "https://quotes.invalid/?s={symbols}&range={months}mo"
    client = UrlClient(url, "QUOTE_TOKEN", pause=0)
    assert client(["A&B", "C"], 3) == answer and len(requests) == len(statuses)
    assert requests[0].full_url == "https://quotes.invalid/?s=A%26B,C&range=3mo"
    assert requests[0].get_header("Authorization") == "Bearer made-up-token"


def test_fetches_every_listed_ticker_with_its_market_lookback(spark, tmp_path):
    def fake_download(symbols, period):
        closes = {
            ("Close", symbol): [float(period.removesuffix("mo"))] for symbol in symbols
        }
        return pd.DataFrame(closes, index=pd.to_datetime(["2026-03-02"]))

    (tmp_path / "A3-3.json").write_text(
        make_json_payload([{"date": to_epoch_seconds(day(0)), "close": 3}])
    )
    symbols_json = '{"brasil": ["A3", "A3", "GONE3"], "eua": ["A", "B", "C", "D", "E"]}'
    landing_dir = str(tmp_path / "landing")
    ticker_lists_df = make_df(spark, tables.TICKER_LISTS.schema, [(1, symbols_json)])
    fetch_history(
        ticker_lists_df,
        landing_dir,
        UrlClient(tmp_path.as_uri() + "/{symbols}-{months}.json", retries=0),
        PanelClient(fake_download),
        symbols_per_download=2,
    )
    assert collect_sorted_tuples(
        read_landing_bars(ticker_lists_df, landing_dir),
        "market",
        "ticker",
        "date",
        "close",
    ) == [
        ("brasil", "A3", day(0), 3),
        *(("eua", ticker, day(0), 12) for ticker in "ABCDE"),
    ]
    responses_df = read_input(spark, landing_dir, tables.FEED_RESPONSES)
    assert collect_sorted_tuples(responses_df.where("payload IS NULL"), "ticker") == [
        ("GONE3",)
    ]
    assert read_input(spark, landing_dir, tables.PANEL_DOWNLOADS).count() == 3

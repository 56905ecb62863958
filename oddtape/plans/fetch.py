"""Fetch the lookback period for every listed ticker, retrying failed requests."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from time import sleep

from pyspark.sql import DataFrame

from oddtape import tables
from oddtape.errors import EmptyTableError
from oddtape.execution.parallel import run_in_parallel
from oddtape.execution.scratch import materialize
from oddtape.execution.sizing import CheckpointResult, checkpoint_with_metrics
from oddtape.kernels.quote_clients import Client
from oddtape.operators import json_feed, wide_feed
from oddtape.operators.conform import BAR_COLUMNS, conform
from oddtape.operators.universe import get_listed_tickers
from oddtape.settings import JSON_MARKET, LOOKBACK_MONTHS, MARKETS, WIDE_MARKET
from oddtape.sources import quotes
from oddtape.sources.inputs import get_input_path, read_input
from oddtape.sources.quotes import UTC_NOW_EXPR, QuoteService

_log = logging.getLogger(__name__)

_MAX_LOGGED_TICKERS = 50

# Per-market functions that extract the usable rows, with a `ticker` column, from raw responses.
_DELIVERY_FILTERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    JSON_MARKET: json_feed.usable,
    WIDE_MARKET: wide_feed.delivered_columns,
}
_LANDING_TABLES = {
    JSON_MARKET: tables.FEED_RESPONSES,
    WIDE_MARKET: tables.PANEL_DOWNLOADS,
}


@dataclass(frozen=True)
class FetchResult:
    """One feed's responses across all attempts (`answers`) and per-ticker status (`outcomes`)."""

    market: str
    answers: DataFrame
    outcomes: DataFrame
    usable_tickers: int

    def require_bars(self) -> None:
        if not self.usable_tickers:
            raise EmptyTableError(f"the {self.market} feed brought no usable answer")


def fetch_feed(
    ticker_lists: DataFrame,
    market: str,
    service: QuoteService,
    retries: int,
    retry_delay: float,
) -> FetchResult:
    """Fetch a market's tickers, retrying those without a usable response up to `retries` times.

    Successful tickers are not requested again, so a ticker's latest usable response comes from its
    first successful attempt. Each attempt's responses are materialized before they are inspected.
    """
    if retries < 0:
        raise ValueError("retries cannot be negative")
    listed = pending = checkpoint_with_metrics(get_listed_tickers(ticker_lists, market))
    responses, outcomes = [], []
    for attempt in range(1, retries + 2):
        if attempt > 1:
            _log.info(
                "asking again for %d %s tickers in %g s",
                pending.count,
                market,
                retry_delay,
            )
            sleep(retry_delay)
        responses.append(
            materialize(service(pending, LOOKBACK_MONTHS[market], attempt))
        )
        fetched = _DELIVERY_FILTERS[market](responses[-1]).selectExpr(
            "ticker", "true AS fetched"
        )
        attempt_outcomes = checkpoint_with_metrics(
            pending.rows.join(fetched.distinct(), "ticker", "left").selectExpr(
                f"'{market}' AS market",
                "ticker",
                f"{attempt} AS attempts",
                "fetched IS TRUE AS fetched",
                f"{UTC_NOW_EXPR} AS asked_at",
            ),
            "count_if(NOT fetched) AS failed",
        )
        failed = attempt_outcomes.rows.filter("NOT fetched")
        pending = CheckpointResult(
            failed.select("ticker"), attempt_outcomes.metrics["failed"], {}
        )
        outcomes.append(attempt_outcomes.rows.filter("fetched"))
        if not pending.count:
            break
    else:
        failed_tickers = [
            ticker
            for (ticker,) in pending.rows.orderBy("ticker").take(_MAX_LOGGED_TICKERS)
        ]
        _log.warning(
            "%d %s tickers got no usable answer, as %s",
            pending.count,
            market,
            failed_tickers,
        )
    unioned = (
        reduce(DataFrame.unionByName, dfs) for dfs in (responses, [*outcomes, failed])
    )
    return FetchResult(market, *unioned, listed.count - pending.count)


def fetch_feeds(
    ticker_lists: DataFrame,
    services: Mapping[str, QuoteService],
    retries: int,
    retry_delay: float,
) -> list[FetchResult]:
    """Run `fetch_feed` for the JSON feed and the wide feed in parallel."""
    jobs = (
        partial(
            fetch_feed, ticker_lists, market, services[market], retries, retry_delay
        )
        for market in MARKETS
    )
    return run_in_parallel(ticker_lists.sparkSession, *jobs)


def fetch_history(
    ticker_lists: DataFrame,
    landing_dir: str,
    json_client: Client,
    wide_client: Client,
    connections: int = quotes.DEFAULT_CONNECTIONS,
    symbols_per_download: int = quotes.SYMBOLS_PER_DOWNLOAD,
    retries: int = 0,
    retry_delay: float = 0,
) -> None:
    """Append both feeds' responses and per-ticker outcomes to the input tables in `landing_dir`.

    Earlier responses are retained, so a ticker whose request fails keeps its last good history.
    Raises `EmptyTableError` after all writes complete if a feed returned no usable response.
    """
    services = quotes.build_live_services(
        json_client, wide_client, connections, symbols_per_download
    )
    results = fetch_feeds(ticker_lists, services, retries, retry_delay)
    for result in results:
        result.answers.write.parquet(
            get_input_path(landing_dir, _LANDING_TABLES[result.market]), mode="append"
        )
        result.outcomes.write.parquet(
            get_input_path(landing_dir, tables.FETCH_OUTCOMES), mode="append"
        )
    for result in results:
        result.require_bars()


def parse_response_bars(
    ticker_lists: DataFrame, responses: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Parse each listed ticker's latest bars from both feeds' responses into the silver schema."""
    json_tickers, wide_tickers = (
        checkpoint_with_metrics(get_listed_tickers(ticker_lists, market))
        for market in MARKETS
    )
    return conform(
        json_feed.get_latest_bars(
            responses, json_tickers.as_join_side(), json_tickers.is_small
        ),
        wide_feed.latest_bars(downloads, wide_tickers.as_join_side()),
    ).selectExpr(*BAR_COLUMNS)


def read_landing_bars(ticker_lists: DataFrame, landing_dir: str) -> DataFrame:
    """Read all responses in `landing_dir` and parse them with `parse_response_bars`."""
    spark = ticker_lists.sparkSession
    responses = (
        read_input(spark, landing_dir, _LANDING_TABLES[market]) for market in MARKETS
    )
    return parse_response_bars(ticker_lists, *responses)

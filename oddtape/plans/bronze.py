"""Ingest raw feed payloads into the bronze tables."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from oddtape import tables
from oddtape.errors import EmptyTableError
from oddtape.execution.sizing import CheckpointResult, checkpoint_with_metrics
from oddtape.operators import json_feed, wide_feed
from oddtape.operators.universe import get_listed_tickers
from oddtape.settings import JSON_MARKET, WIDE_MARKET
from oddtape.sources.store import Store
from oddtape.tables import Table

_log = logging.getLogger(__name__)

_MAX_LOGGED_TICKERS = 50


def ingest_json_feed(
    store: Store, ticker_lists: DataFrame, responses: DataFrame
) -> None:
    """Overwrite the JSON feed's bronze table with each listed ticker's latest usable response."""
    _ingest(
        store,
        get_listed_tickers(ticker_lists, JSON_MARKET),
        lambda tickers: json_feed.get_latest_bars_from_log(responses, tickers),
        tables.JSON_BARS,
        tables.MISSING_JSON_TICKERS,
    )


def ingest_wide_feed(
    store: Store, ticker_lists: DataFrame, downloads: DataFrame
) -> None:
    """Overwrite the wide feed's bronze table with each listed ticker's latest usable file."""
    _ingest(
        store,
        get_listed_tickers(ticker_lists, WIDE_MARKET),
        lambda tickers: wide_feed.latest_bars(downloads, tickers.as_join_side()),
        tables.WIDE_BARS,
        tables.MISSING_WIDE_TICKERS,
    )


def _ingest(
    store: Store,
    listed_tickers: DataFrame,
    load_bars: Callable[[CheckpointResult], DataFrame],
    bronze_table: Table,
    missing_tickers_table: Table,
) -> None:
    """Write the bars to the bronze table and report listed tickers that have none.

    An empty feed raises `EmptyTableError` and leaves the existing bars unchanged.
    """
    tickers = checkpoint_with_metrics(listed_tickers)
    try:
        store.replace(bronze_table, load_bars(tickers), require_rows=True)
    except EmptyTableError:
        _report_missing(store, missing_tickers_table, tickers.rows)
        raise
    ingested_tickers = store.read(bronze_table).select("ticker").distinct()
    _report_missing(
        store,
        missing_tickers_table,
        tickers.rows.join(ingested_tickers, "ticker", "left_anti"),
    )


def _report_missing(store: Store, table: Table, missing_tickers: DataFrame) -> None:
    store.replace(table, missing_tickers)
    sample = [
        ticker
        for (ticker,) in store.read(table).orderBy("ticker").take(_MAX_LOGGED_TICKERS)
    ]
    if sample:
        _log.warning(
            "listed tickers without usable data include %s; see %s", sample, table.name
        )

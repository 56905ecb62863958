"""Queries on the ticker lists and raw feed responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from oddtape import tables
from oddtape.operators import json_feed, universe, wide_feed
from oddtape.plans import bronze, fetch, night, refresh
from oddtape.sources.inputs import read_input
from oddtape.sources.replies import build_recorded_services
from oddtape.sources.warehouse import Warehouse
from oddtape.tables import FEED_RESPONSES, PANEL_DOWNLOADS, TICKER_DAY_KEY, TICKER_LISTS


def ticker_universe(spark: SparkSession, source: str) -> DataFrame:
    """Return the tickers to fetch per market and how often each appears in the ticker lists."""
    return universe.build_universe(read_input(spark, source, TICKER_LISTS))


def universe_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the ticker lists with the feeds to identify missing and unlisted tickers."""
    return universe.compute_coverage(
        read_input(spark, source, TICKER_LISTS),
        read_input(spark, source, FEED_RESPONSES),
        read_input(spark, source, PANEL_DOWNLOADS),
    )


def json_response_audit(spark: SparkSession, source: str) -> DataFrame:
    """Validate each JSON feed response and report the reason for any failure."""
    return json_feed.audit_responses(read_input(spark, source, FEED_RESPONSES))


def wide_download_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count malformed lines, unknown columns and tickers without prices in each wide feed file."""
    return wide_feed.audit_downloads(read_input(spark, source, PANEL_DOWNLOADS))


def refetch_differences(spark: SparkSession, source: str) -> DataFrame:
    """Return the JSON feed bars added, dropped or changed between a ticker's last two fetches."""
    return json_feed.diff_latest_responses(read_input(spark, source, FEED_RESPONSES))


def ingest_json_feed(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the JSON feed and return its bronze table."""
    warehouse = Warehouse.temporary(spark)
    ticker_lists = read_input(spark, source, TICKER_LISTS)
    bronze.ingest_json_feed(
        warehouse, ticker_lists, read_input(spark, source, FEED_RESPONSES)
    )
    return warehouse.read(tables.JSON_BARS)


def ingest_wide_feed(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the wide feed and return its bronze table without the line number column."""
    warehouse = Warehouse.temporary(spark)
    ticker_lists = read_input(spark, source, TICKER_LISTS)
    bronze.ingest_wide_feed(
        warehouse, ticker_lists, read_input(spark, source, PANEL_DOWNLOADS)
    )
    return warehouse.read(tables.WIDE_BARS).drop("index")


def daily_full_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Run the nightly refresh once and return the features left-joined to their anomaly scores."""
    warehouse = Warehouse.temporary(spark)
    journal = refresh.Journal(spark, warehouse.root.path("journal"))
    refresh.run_stages(
        spark, refresh.build_nightly_stages(warehouse, source), journal, retries=0
    )
    scores = warehouse.read(tables.SCORES).select(
        *TICKER_DAY_KEY, "anomaly_flag", "anomaly_score"
    )
    return (
        warehouse.read(tables.STOCK_FEATURES)
        .join(scores, list(TICKER_DAY_KEY), "left")
        .selectExpr(*tables.STOCK_FEATURES.columns, "anomaly_flag", "anomaly_score")
    )


def fetch_live_history(spark: SparkSession, source: str) -> DataFrame:
    """Fetch and return each listed ticker's bars for the lookback period from recorded services."""
    ticker_lists = read_input(spark, source, TICKER_LISTS)
    services = build_recorded_services(
        read_input(spark, source, tables.SERVICE_REPLIES)
    )
    feeds = fetch.fetch_feeds(
        ticker_lists, services, refresh.MAX_RETRIES, retry_delay=0
    )
    for feed in feeds:
        feed.require_bars()
    return fetch.parse_response_bars(ticker_lists, *(feed.answers for feed in feeds))


def nightly_fetch_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Run the nightly pipeline on recorded services and report each listed ticker's status."""
    warehouse = Warehouse.temporary(spark)
    services = build_recorded_services(
        read_input(spark, source, tables.SERVICE_REPLIES)
    )
    read_ticker_lists = partial(read_input, spark, source, TICKER_LISTS)
    stages = night.build_fetch_and_refresh_stages(
        warehouse, warehouse, read_ticker_lists, services, retry_delay=0
    )
    journal = refresh.Journal(spark, warehouse.root.path("journal"))
    refresh.run_stages(spark, stages, journal, retry_delay=0)
    return night.build_ticker_report(warehouse, warehouse)

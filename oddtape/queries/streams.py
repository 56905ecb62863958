"""Backfills that replay stored tables through a streaming job and return its output."""

from pyspark.sql import DataFrame, SparkSession

from oddtape import tables
from oddtape.plans import gold
from oddtape.sources.inputs import read_versions
from oddtape.sources.warehouse import Warehouse
from oddtape.streaming import alerts, bars, feeds
from oddtape.streaming.landing import replay_as_stream


def stream_json_feed_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Build the bronze log of bars from valid, deduplicated responses."""
    warehouse = Warehouse.temporary(spark)
    responses = replay_as_stream(spark, source, tables.FEED_RESPONSES)
    feeds.log_responses(responses, warehouse).awaitTermination()
    return feeds.read_logged_bars(warehouse)


def stream_conform_feeds(spark: SparkSession, source: str) -> DataFrame:
    """Build the silver log by conforming all bars from both bronze streams."""
    warehouse = Warehouse.temporary(spark)
    json_bars = replay_as_stream(spark, source, tables.SOURCE_JSON_BARS)
    wide_bars = replay_as_stream(spark, source, tables.SOURCE_WIDE_BARS)
    feeds.log_conformed_bars(json_bars, wide_bars, warehouse).awaitTermination()
    return feeds.read_conformed_bars(warehouse)


def stream_upsert_bars(spark: SparkSession, source: str) -> DataFrame:
    """Build the current bars by upserting each micro-batch into an initially empty table."""
    warehouse = Warehouse.temporary(spark)
    versions = replay_as_stream(spark, source, tables.STOCK_BARS)
    bars.maintain_current_bars(versions, warehouse).awaitTermination()
    return warehouse.read(tables.CURRENT_BARS)


def stream_self_zscores(spark: SparkSession, source: str) -> DataFrame:
    """Compute returns and rolling z-scores, updated per micro-batch for late and corrected bars."""
    warehouse = Warehouse.temporary(spark)
    versions = replay_as_stream(spark, source, tables.STOCK_BARS)
    bars.maintain_self_zscores(versions, warehouse).awaitTermination()
    return warehouse.read(tables.LIVE_ZSCORES).drop("bar_id", "fetched_at")


def stream_market_day_moments(spark: SparkSession, source: str) -> DataFrame:
    """Compute each market-day's return aggregates after applying the streamed updates."""
    warehouse = Warehouse.temporary(spark)
    bars.store_market_day_moments(warehouse, read_versions(spark, source))
    updates = replay_as_stream(spark, source, tables.BAR_UPDATES)
    bars.maintain_market_day_moments(updates, warehouse).awaitTermination()
    return warehouse.read(tables.LIVE_MOMENTS)


def stream_fetch_monitor(spark: SparkSession, source: str) -> DataFrame:
    """Count deliveries, late-arriving bars and null closes per market and hour."""
    warehouse = Warehouse.temporary(spark)
    versions = replay_as_stream(spark, source, tables.STOCK_BARS)
    feeds.monitor_deliveries(versions, warehouse).awaitTermination()
    return warehouse.read(tables.LIVE_DELIVERIES)


def stream_anomaly_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Score the ticker-days added by the streamed updates, using the saved models."""
    warehouse = Warehouse.temporary(spark)
    gold.store_bars_and_features(warehouse, read_versions(spark, source))
    gold.detect_anomalies(warehouse)
    updates = replay_as_stream(spark, source, tables.BAR_UPDATES)
    alerts.maintain_alerts(updates, warehouse).awaitTermination()
    return warehouse.read(tables.LIVE_SCORES)

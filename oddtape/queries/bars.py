"""Queries on fetched bar versions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from oddtape import tables
from oddtape.operators import quality, versions
from oddtape.plans import silver
from oddtape.sources.inputs import read_versions
from oddtape.sources.warehouse import Warehouse
from oddtape.tables import BAR_UPDATES, CURRENT_BARS, TICKER_DAY_KEY


def current_bars(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest version and the version count for each ticker-day."""
    return versions.get_current_bars_with_counts(read_versions(spark, source))


def validate_bars(spark: SparkSession, source: str) -> DataFrame:
    """Return each version's validation status from the accepted and quarantine tables."""
    warehouse = Warehouse.temporary(spark)
    silver.validate_bars(warehouse, read_versions(spark, source))
    return (
        silver.accepted_bars(warehouse)
        .selectExpr("*", "'ok' AS status")
        .unionByName(silver.quarantined_bars(warehouse))
        .selectExpr("bar_id", "market", *TICKER_DAY_KEY, "status")
    )


def upsert_bars(spark: SparkSession, source: str) -> DataFrame:
    """Upsert the updates and return the current bars, labelled `inserted`, `updated` or `kept`."""
    warehouse = Warehouse.temporary(spark)
    silver.store_current_bars(warehouse, read_versions(spark, source))
    upserted = silver.upsert_bars(warehouse, read_versions(spark, source, BAR_UPDATES))
    actions = upserted.as_join_side(upserted.rows.select(*TICKER_DAY_KEY, "action"))
    return (
        warehouse.read(CURRENT_BARS)
        .join(actions, list(TICKER_DAY_KEY), "left")
        .selectExpr(*CURRENT_BARS.columns, "coalesce(action, 'kept') AS action")
    )


def bar_revision_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each bar's revisions with their validity intervals (SCD Type 2)."""
    warehouse = Warehouse.temporary(spark)
    silver.store_history(warehouse, read_versions(spark, source))
    return warehouse.read(tables.BAR_HISTORY)


def lookback_retention(
    spark: SparkSession, source: str, as_of: date = date(2026, 9, 30)
) -> DataFrame:
    """Apply each market's lookback retention period and return the remaining bars."""
    warehouse = Warehouse.temporary(spark)
    silver.store_current_bars(warehouse, read_versions(spark, source))
    silver.apply_retention(warehouse, as_of)
    return warehouse.read(CURRENT_BARS).drop(*versions.VERSION_ORDER)


def missing_trading_days(spark: SparkSession, source: str) -> DataFrame:
    """Find gaps in each ticker's history, where one return silently spans several trading days."""
    return quality.find_missing_trading_days(
        versions.get_current_closes(read_versions(spark, source))
    )


def stale_price_runs(spark: SparkSession, source: str) -> DataFrame:
    """Find runs of unchanged closes long enough to leave the z-score undefined."""
    return quality.find_stale_runs(
        versions.get_current_closes(read_versions(spark, source))
    )


def price_spikes(spark: SparkSession, source: str, min_factor: float = 5) -> DataFrame:
    """Find one-day spikes against both adjacent closes: feed errors that would be flagged twice."""
    return quality.find_price_spikes(
        versions.get_current_closes(read_versions(spark, source)), min_factor
    )


def bar_arrival_lag(spark: SparkSession, source: str) -> DataFrame:
    """Return the arrival lag and the number of corrected bars for each market-day."""
    return versions.compute_arrival_lag(read_versions(spark, source))

"""Queries on returns, z-scores and the rule-based screens over them."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from oddtape import tables
from oddtape.execution.probing import with_columns_of
from oddtape.execution.scratch import materialize
from oddtape.operators import clipping, features, peers, screens, series, sketches
from oddtape.operators.features import MODEL_COLUMNS
from oddtape.operators.versions import get_current_closes
from oddtape.plans import gold
from oddtape.settings import ZSCORE_THRESHOLD
from oddtape.sources.inputs import read_versions
from oddtape.sources.warehouse import Warehouse
from oddtape.tables import BAR_UPDATES, STOCK_FEATURES, TICKER_DAY_KEY


def closes(spark: SparkSession, source: str) -> DataFrame:
    """Return the market and closing price of every current bar."""
    return get_current_closes(read_versions(spark, source))


def build_stock_features(spark: SparkSession, source: str) -> DataFrame:
    """Build the feature table: returns with z-scores against ticker history and market peers."""
    warehouse = Warehouse.temporary(spark)
    gold.store_features(warehouse, closes(spark, source))
    return warehouse.read(STOCK_FEATURES)


def incremental_features(spark: SparkSession, source: str) -> DataFrame:
    """Merge the updates and return all feature rows, labelled `new`, `restated` or `same`."""
    warehouse = Warehouse.temporary(spark)
    gold.store_bars_and_features(warehouse, read_versions(spark, source))
    # Read before the merge to avoid looking up the changed keys twice: on read and for labelling.
    previous_features = warehouse.read(STOCK_FEATURES)
    changes = gold.update_features(warehouse, read_versions(spark, source, BAR_UPDATES))
    labels = replace(changes, rows=changes.rows.select(*TICKER_DAY_KEY, "change"))
    unchanged = with_columns_of(previous_features, labels, TICKER_DAY_KEY).filter(
        "change IS NULL"
    )
    return unchanged.unionByName(changes.rows).selectExpr(
        *STOCK_FEATURES.columns,
        "IF(change IS NULL OR ticker IS NULL, 'same', change) AS change",
    )


def features_as_of(
    spark: SparkSession, source: str, cutoff: datetime = datetime(2026, 9, 1)
) -> DataFrame:
    """Return the point-in-time feature table before `cutoff`, flagging rows restated since."""
    return features.build_features_as_of(read_versions(spark, source), cutoff)


def daily_returns(spark: SparkSession, source: str) -> DataFrame:
    """Compute each bar's percent change from its ticker's previous close."""
    return series.with_returns(closes(spark, source))


def _returns_without_closes(spark: SparkSession, source: str) -> DataFrame:
    return daily_returns(spark, source).drop("today_close", "yesterday_close")


def trailing_return_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compare each return with the mean and standard deviation of its ticker's prior returns."""
    return series.with_trailing_stats(_returns_without_closes(spark, source))


def multi_window_zscores(
    spark: SparkSession, source: str, window_sizes: Sequence[int] = (7, 14, 28, 56)
) -> DataFrame:
    """Compute each return's z-score over several trailing windows, for tuning the window size."""
    columns = [
        f"{name}_{size}" for size in window_sizes for name in ("observations", "zscore")
    ]
    zscores = series.with_trailing_windows(
        _returns_without_closes(spark, source), window_sizes
    )
    return zscores.selectExpr("market", *TICKER_DAY_KEY, *columns)


def market_day_moments(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count, sum and sum of squares of each market-day's returns."""
    return peers.market_day_moments(_returns_without_closes(spark, source))


def peer_return_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compare each return with those of the market's other tickers on the same day."""
    return peers.with_peer_stats(materialize(_returns_without_closes(spark, source)))


def clipped_market_baseline(spark: SparkSession, source: str) -> DataFrame:
    """Compute each market-day's mean and stddev, excluding outliers that could mask anomalies."""
    return clipping.compute_clipped_baseline(
        materialize(_returns_without_closes(spark, source).drop("ticker"))
    )


def scorable_features(spark: SparkSession, source: str) -> DataFrame:
    """Return the rows eligible for scoring, with their close and features."""
    return features.filter_scorable(features.build_features(closes(spark, source)))


def model_input(spark: SparkSession, source: str) -> DataFrame:
    """Return the rows past the warm-up period, with the three features used to fit the models."""
    return scorable_features(spark, source).selectExpr(*MODEL_COLUMNS)


def scoring_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report how many of each ticker's bars are scored and why the rest are excluded."""
    return features.compute_scoring_coverage(closes(spark, source))


def unusual_moves(
    spark: SparkSession, source: str, threshold: float = ZSCORE_THRESHOLD
) -> DataFrame:
    """Find ticker-days whose return is an outlier against both ticker history and market peers."""
    return screens.find_unusual_moves(model_input(spark, source), threshold)


def masked_moves(
    spark: SparkSession, source: str, threshold: float = ZSCORE_THRESHOLD
) -> DataFrame:
    """Find unusual moves that are only detected after excluding the market-day's outliers."""
    ticker_features = materialize(series.with_own_features(closes(spark, source)))
    scorable_rows = features.filter_scorable(peers.with_peer_zscore(ticker_features))
    return screens.find_masked_moves(
        scorable_rows, clipping.compute_clipped_baseline(ticker_features), threshold
    )


def daily_top_movers(spark: SparkSession, source: str, top_n: int = 10) -> DataFrame:
    """Return the tickers that deviated most from their market on each day."""
    return screens.find_top_movers(
        features.build_features(closes(spark, source)), top_n
    )


def market_stress_days(
    spark: SparkSession, source: str, threshold: float = ZSCORE_THRESHOLD
) -> DataFrame:
    """Compute each market's daily share of abnormal moves, which a fixed anomaly rate hides."""
    return screens.compute_daily_stress(
        series.with_own_features(closes(spark, source)), threshold
    )


def approx_feature_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate feature percentiles per market and month, for drift monitoring."""
    return sketches.estimate_feature_quantiles(model_input(spark, source))


def approx_unusual_ticker_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct tickers with an unusual move from stored daily sketches."""
    warehouse = Warehouse.temporary(spark)
    gold.store_ticker_sketches(warehouse, model_input(spark, source))
    return sketches.estimate_distinct_tickers(warehouse.read(tables.DAILY_SKETCHES))

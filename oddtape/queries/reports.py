"""Queries for the anomaly dashboard."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from oddtape.execution.scratch import materialize
from oddtape.operators import aftermath, detection, report
from oddtape.operators.features import build_features, filter_scorable
from oddtape.operators.report import DEFAULT_FILTER, REPORT_COLUMNS, ReportFilter
from oddtape.operators.series import with_bar_number
from oddtape.plans import dashboard, gold
from oddtape.queries.features import closes, model_input, scorable_features
from oddtape.settings import WIDE_MARKET
from oddtape.sources.warehouse import Warehouse


def _with_predictions(features_df: DataFrame) -> DataFrame:
    """Train on `features_df` and score it, passing extra columns through to avoid a join.

    Features are already materialized apart from a join to a small table, so they can be rescanned
    without materializing them again.
    """
    return detection.train(features_df)[1]


def anomaly_report(
    spark: SparkSession, source: str, report_filter: ReportFilter = DEFAULT_FILTER
) -> DataFrame:
    """Publish every dashboard view for `report_filter` and return the unfiltered report table."""
    warehouse = Warehouse.temporary(spark)
    gold.store_features(warehouse, closes(spark, source))
    gold.detect_anomalies(warehouse)
    return dashboard.publish_report(warehouse, report_filter)


def anomaly_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count anomalies overall and per market."""
    return report.build_summary(_with_predictions(model_input(spark, source)))


def report_filter_options(spark: SparkSession, source: str) -> DataFrame:
    """Return filter options: sorted markets, their sorted tickers and the overall date range."""
    return report.filter_options(model_input(spark, source))


def report_slice(
    spark: SparkSession,
    source: str,
    market: str = WIDE_MARKET,
    tickers: list[str] | None = None,
    start_date: date = date(2026, 4, 1),
    end_date: date = date(2026, 6, 30),
) -> DataFrame:
    """Filter the report by market, tickers (by default the market's first ten) and date range.

    The model is still trained on all of the market's rows.
    """
    features_df = materialize(
        report.select(scorable_features(spark, source), ReportFilter(market))
    )
    if tickers is None:
        tickers = report.get_first_tickers(features_df, market, 10)
    _, predictions = detection.train(features_df)
    filtered_df = report.select(
        predictions, ReportFilter(market, tickers, start_date, end_date)
    )
    return filtered_df.selectExpr(*REPORT_COLUMNS)


def price_series(spark: SparkSession, source: str) -> DataFrame:
    """Return the chart series for every market: each ticker's closing prices in date order."""
    return report.price_series(scorable_features(spark, source))


def anomaly_markers(spark: SparkSession, source: str) -> DataFrame:
    """Return the chart's anomaly markers for the default view, which shows the first market."""
    _, predictions = detection.train(
        report.select(materialize(scorable_features(spark, source)))
    )
    return report.build_anomaly_markers(predictions)


def ranked_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Rank each market's anomalies, most anomalous first, with their closing price and features."""
    return report.rank_anomalies(_with_predictions(scorable_features(spark, source)))


def anomaly_rate_by_ticker(spark: SparkSession, source: str) -> DataFrame:
    """Compute each ticker's anomaly rate and most anomalous date."""
    return report.compute_rate_by_ticker(_with_predictions(model_input(spark, source)))


def anomaly_rate_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Compute each market's monthly anomaly rate, with a breakdown into up and down moves."""
    return report.compute_rate_by_month(_with_predictions(model_input(spark, source)))


def anomaly_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Group a ticker's consecutive flagged days into one row, so each event is reported once."""
    features_df = filter_scorable(
        build_features(with_bar_number(closes(spark, source)))
    ).drop("today_close")
    return report.group_into_episodes(_with_predictions(features_df))


def returns_after_anomalies(
    spark: SparkSession, source: str, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Compare forward returns of anomalies and all scored days to show if moves hold or reverse."""
    features_df = filter_scorable(
        build_features(aftermath.with_forward_closes(closes(spark, source), horizons))
    )
    return aftermath.summarize_forward_returns(_with_predictions(features_df), horizons)

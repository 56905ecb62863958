"""Build the report table and the dashboard views derived from it."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddtape.execution.sizing import CheckpointResult, checkpoint_with_metrics
from oddtape.functions.expressions import aggregate_by
from oddtape.operators.detection import IS_FLAGGED
from oddtape.operators.ordering import with_row_number
from oddtape.operators.series import OVER_HISTORY
from oddtape.settings import FEATURES, MARKETS
from oddtape.tables import REPORT_MARKERS, REPORT_RANKING, TICKER_DAY_KEY

REPORT_COLUMNS = (
    *TICKER_DAY_KEY,
    "market",
    "today_close",
    *FEATURES,
    "anomaly_flag",
    "anomaly_score",
)

_MOST_ANOMALOUS = "min(struct(anomaly_score, date))"


@dataclass(frozen=True)
class ReportFilter:
    """User-selected report filters. `None` means the first market, all tickers or no date bound."""

    market: str | None = None
    tickers: Sequence[str] | None = None
    start: date | None = None
    end: date | None = None


DEFAULT_FILTER = ReportFilter()


def join_report(features: DataFrame, scores: DataFrame) -> DataFrame:
    """Inner join features and anomaly scores on ticker and date."""
    predictions = scores.select(*TICKER_DAY_KEY, "anomaly_flag", "anomaly_score")
    return features.join(predictions, list(TICKER_DAY_KEY)).selectExpr(*REPORT_COLUMNS)


def select(
    report: DataFrame, report_filter: ReportFilter = DEFAULT_FILTER
) -> DataFrame:
    """Filter the report to one market, the selected tickers and an inclusive date range."""
    market = report_filter.market
    if market is None:
        (market,) = report.selectExpr("min(market)").first()
    filtered = report.filter(F.col("market") == F.lit(market))
    if report_filter.tickers is not None:
        filtered = filtered.filter(F.col("ticker").isin(list(report_filter.tickers)))
    if report_filter.start is not None:
        filtered = filtered.filter(f"date >= DATE '{report_filter.start.isoformat()}'")
    if report_filter.end is not None:
        filtered = filtered.filter(f"date <= DATE '{report_filter.end.isoformat()}'")
    return filtered


def get_first_tickers(report: DataFrame, market: str, limit: int) -> list[str]:
    """Return the first page of a market's ticker filter: up to `limit` tickers in ascending order."""
    tickers = report.filter(F.col("market") == market).select("ticker").distinct()
    return [ticker for (ticker,) in tickers.orderBy("ticker").take(limit)]


def count_by_ticker(report: DataFrame) -> CheckpointResult:
    """Count `rows` and `anomalies` per market and ticker, with `markets` and the date range as metrics.

    The summary, the filter options and the default market are all derived from this result.
    """
    is_flagged = IS_FLAGGED if "anomaly_flag" in report.columns else "false"
    count_exprs = ("count(1) AS rows", f"count_if({is_flagged}) AS anomalies")
    date_exprs = ("unix_date(min(date)) AS since", "unix_date(max(date)) AS until")
    # The collected set stays small because a report only contains the few modelled markets.
    metric_exprs = (
        "collect_set(market) AS markets",
        "min(since) AS since",
        "max(until) AS until",
    )
    return checkpoint_with_metrics(
        aggregate_by(report, ["market", "ticker"], *count_exprs, *date_exprs),
        *metric_exprs,
    )


def build_summary(report: DataFrame) -> DataFrame:
    """Return one row with the total anomaly count and the anomaly and row counts per market."""
    return build_summary_from_counts(
        report.selectExpr("market", "1 AS rows", f"int({IS_FLAGGED}) AS anomalies")
    )


def build_summary_from_counts(counts: DataFrame) -> DataFrame:
    """Like `build_summary`, but from partial counts of each market's `rows` and `anomalies`."""
    return counts.selectExpr(
        "coalesce(sum(anomalies), 0) AS total_anomalies",
        *(
            f"coalesce(sum({metric}) FILTER (WHERE market = '{market}'), 0) AS {market}_{metric}"
            for metric in ("anomalies", "rows")
            for market in MARKETS
        ),
    )


def filter_options(report: DataFrame) -> DataFrame:
    """List the markets and their tickers, numbered in ascending order, with the overall date range."""
    return build_filter_options_from_counts(count_by_ticker(report))


def build_filter_options_from_counts(ticker_counts: CheckpointResult) -> DataFrame:
    """Like `filter_options`, but from the result of `count_by_ticker`."""
    markets = F.lit(sorted(ticker_counts.metrics["markets"])).cast("array<string>")
    tickers = ticker_counts.rows.select("market", "ticker")
    return with_row_number(tickers, ["market"], ["ticker"], "ticker_position").select(
        "market",
        "ticker",
        F.array_position(markets, F.col("market")).cast("int").alias("market_position"),
        "ticker_position",
        F.date_from_unix_date(F.lit(ticker_counts.metrics["since"])).alias("date_min"),
        F.date_from_unix_date(F.lit(ticker_counts.metrics["until"])).alias("date_max"),
    )


def price_series(report: DataFrame) -> DataFrame:
    """Return each ticker's closing prices for the chart, numbered by date in `point`."""
    point_expr = (
        "bigint(row_number() OVER (PARTITION BY ticker, market ORDER BY date)) AS point"
    )
    return report.selectExpr("market", *TICKER_DAY_KEY, point_expr, "today_close")


def build_anomaly_markers(report: DataFrame) -> DataFrame:
    """Return the date and closing price of each flagged row for use as chart markers."""
    return report.filter(IS_FLAGGED).selectExpr(*REPORT_MARKERS.columns)


def rank_anomalies(report: DataFrame) -> DataFrame:
    """Rank all flagged rows within each market, most anomalous first."""
    ranked = with_row_number(
        report.filter(IS_FLAGGED),
        ["market"],
        ["anomaly_score", *TICKER_DAY_KEY],
        "position",
    )
    return ranked.selectExpr(*REPORT_RANKING.columns)


def compute_rate_by_ticker(predictions: DataFrame) -> DataFrame:
    """Compute each ticker's anomaly rate, lowest-scoring date and latest anomaly date."""
    return aggregate_by(
        predictions,
        ["market", "ticker"],
        "count(1) AS scored_days",
        f"count_if({IS_FLAGGED}) AS anomaly_days",
        f"count_if({IS_FLAGGED}) / count(1) AS anomaly_rate",
        "min(anomaly_score) AS lowest_score",
        f"{_MOST_ANOMALOUS}.date AS lowest_score_date",
        f"max(IF({IS_FLAGGED}, date, NULL)) AS last_anomaly_date",
    )


def compute_rate_by_month(predictions: DataFrame) -> DataFrame:
    """Compute each market's monthly anomaly rate, with counts of rows, tickers, rises and falls."""
    ticker_counts = aggregate_by(
        predictions.selectExpr("*", "trunc(date, 'month') AS month"),
        ["market", "month", "ticker"],
        "count(1) AS scored",
        f"count_if({IS_FLAGGED}) AS flagged",
        f"count_if({IS_FLAGGED} AND daily_variation_pct > 0) AS rose",
        f"count_if({IS_FLAGGED} AND daily_variation_pct < 0) AS fell",
    )
    return aggregate_by(
        ticker_counts,
        ["market", "month"],
        "sum(scored) AS scored_rows",
        "count(1) AS scored_tickers",
        "sum(flagged) AS anomalies",
        "count_if(flagged > 0) AS anomalous_tickers",
        "sum(rose) AS rises",
        "sum(fell) AS falls",
        "sum(flagged) / sum(scored) AS anomaly_rate",
    )


def group_into_episodes(predictions: DataFrame) -> DataFrame:
    """Aggregate each run of a ticker's consecutive flagged bars into one row (gaps and islands).

    `predictions` must include a `bar_number` computed over the ticker's full history, so that an
    unscored bar also ends an episode.
    """
    flagged = predictions.filter(IS_FLAGGED).selectExpr(
        "*", f"bar_number - row_number() {OVER_HISTORY} AS episode"
    )
    return aggregate_by(
        flagged,
        ["ticker", "episode"],
        "min_by(market, date) AS market",
        "min(date) AS start_date",
        "max(date) AS end_date",
        "count(1) AS bar_count",
        "min(anomaly_score) AS lowest_score",
        f"{_MOST_ANOMALOUS}.date AS peak_date",
    ).selectExpr("market", "* EXCEPT (market, episode)")

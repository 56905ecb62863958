"""Build the feature table and filter it to the rows that the models can score."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddtape.execution.scratch import materialize
from oddtape.functions.expressions import comma_separated, aggregate_by
from oddtape.operators.peers import with_peer_zscore
from oddtape.operators.series import (
    with_bar_number,
    with_both_returns,
    with_own_features,
    with_self_zscore,
)
from oddtape.operators.versions import get_current_and_as_of_closes
from oddtape.settings import FEATURES, MARKETS, ROLLING_WINDOW_SIZE
from oddtape.tables import STOCK_FEATURES, TICKER_DAY_KEY

# Model input: the identifier columns, followed by the feature columns.
MODEL_COLUMNS = ("market", *TICKER_DAY_KEY, *FEATURES)


def build_features(
    closes: DataFrame, window: int = ROLLING_WINDOW_SIZE, ready: DataFrame | None = None
) -> DataFrame:
    """Add the daily return and both z-scores, given one `market` and `close` per ticker and date.

    `ready` holds materialized rows for other tickers, with every feature but `daily_market_zscore`.
    """
    ticker_features = materialize(with_own_features(closes, window))
    return with_peer_zscore(
        ticker_features if ready is None else ticker_features.unionByName(ready)
    )


def build_adjusted_features(
    closes: DataFrame, window: int = ROLLING_WINDOW_SIZE
) -> DataFrame:
    """Like `build_features`, but use the return of `adjusted_close` where it is available."""
    returns = with_both_returns(closes).selectExpr(
        "market",
        *TICKER_DAY_KEY,
        "today_close",
        "adjusted_variation_pct IS NOT NULL AS is_adjusted",
        "coalesce(adjusted_variation_pct, daily_variation_pct) AS daily_variation_pct",
    )
    return with_peer_zscore(materialize(with_self_zscore(returns, window)))


def filter_scorable(
    features: DataFrame,
    window: int = ROLLING_WINDOW_SIZE,
    markets: Sequence[str] = MARKETS,
) -> DataFrame:
    """Keep the rows in `markets` that have a full rolling window and no null features."""
    features_not_null = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)
    return (
        features.filter(F.col("market").isin(*markets))
        .filter(f"rolling_observation = {window:d} AND {features_not_null}")
        .drop("rolling_observation")
    )


def compute_scoring_coverage(
    closes: DataFrame,
    window: int = ROLLING_WINDOW_SIZE,
    markets: Sequence[str] = MARKETS,
) -> DataFrame:
    """Count each ticker's bars by the first reason that excludes them from scoring."""
    reason_conditions = {
        "other_market": "NOT is_modelled",
        "warm_up": f"bar_number <= {window + 1:d}",
        "broken_window": f"rolling_observation < {window:d}",
        "no_return": "daily_variation_pct IS NULL",
        "flat_window": "self_zscore IS NULL",
        "no_peer_spread": "daily_market_zscore IS NULL",
        "scored": "true",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in reason_conditions.items()
    )
    classified_df = (
        build_features(with_bar_number(closes), window)
        .withColumn("is_modelled", F.col("market").isin(*markets))
        .selectExpr("market", *TICKER_DAY_KEY, f"CASE {when_clauses} END AS reason")
    )
    return aggregate_by(
        classified_df,
        ["market", "ticker"],
        "count(1) AS bar_count",
        *(f"count_if(reason = '{name}') AS {name}" for name in reason_conditions),
        "max(IF(reason = 'scored', date, NULL)) AS last_scored_date",
    )


def build_features_as_of(
    versions: DataFrame, cutoff: datetime, window: int = ROLLING_WINDOW_SIZE
) -> DataFrame:
    """Build point-in-time features from versions before `cutoff` (UTC) and flag later restatements.

    A bar's as-of and current values share one row, so comparing them needs no join. Per-ticker
    features are computed twice only for revised tickers; their peers repeat only the market z-score.
    """
    series_columns = ("daily_variation_pct", "self_zscore", "rolling_observation")
    ticker_struct = f"struct(market, today_close, {comma_separated(series_columns)})"
    values_struct = f"struct({comma_separated(c for c in STOCK_FEATURES.columns if c not in TICKER_DAY_KEY)})"
    closes = _with_revised_flag(get_current_and_as_of_closes(versions, cutoff))
    current_features = materialize(with_own_features(closes, window))

    as_of_df = current_features.filter("known IS NOT NULL")
    common_columns = ("known.market", *TICKER_DAY_KEY, f"{ticker_struct} AS today")
    revised_df = as_of_df.filter("is_revised").selectExpr(
        *common_columns, "known.close"
    )
    unchanged_df = as_of_df.filter("NOT is_revised").selectExpr(
        *common_columns, "known.close AS today_close", *series_columns
    )
    as_of_features = build_features(revised_df, window, ready=unchanged_df)

    # A row with a null ticker counts as a peer, but is not a bar that could be restated.
    comparison_df = as_of_features.filter("ticker IS NOT NULL").selectExpr(
        *TICKER_DAY_KEY, "today.*", f"{values_struct} AS earlier"
    )
    return with_peer_zscore(comparison_df, among=current_features).selectExpr(
        *(
            name if name in TICKER_DAY_KEY else f"earlier.{name}"
            for name in STOCK_FEATURES.columns
        ),
        f"earlier IS DISTINCT FROM {values_struct} AS restated_since",
    )


def _with_revised_flag(closes: DataFrame) -> DataFrame:
    """Add `is_revised`: whether a bar was added or changed up to the ticker's last `known` date."""
    over_ticker = "OVER (PARTITION BY ticker)"
    first_changed_date = (
        f"min(IF(known <=> struct(market, close), NULL, date)) {over_ticker}"
    )
    last_known_date = f"max(IF(known IS NULL, NULL, date)) {over_ticker}"
    return closes.selectExpr(
        "*", f"({first_changed_date} <= {last_known_date}) IS TRUE AS is_revised"
    )

"""Rule-based feature screens that do not require a model."""

from pyspark.sql import DataFrame

from oddtape.execution.sizing import prepare_lookup_table
from oddtape.functions.expressions import evaluate_once, aggregate_by
from oddtape.functions.numeric import round2
from oddtape.operators.features import MODEL_COLUMNS
from oddtape.operators.ordering import with_row_number, top_n_per_key
from oddtape.settings import FEATURES, ROLLING_WINDOW_SIZE, ZSCORE_THRESHOLD
from oddtape.tables import MARKET_DAY_KEY, TICKER_DAY_KEY


def is_unusual(threshold: float = ZSCORE_THRESHOLD) -> str:
    """Return a SQL predicate: the absolute self and market z-scores are both at least `threshold`."""
    return f"(abs(self_zscore) >= {float(threshold)} AND abs(daily_market_zscore) >= {float(threshold)})"


def find_unusual_moves(
    scorable: DataFrame, threshold: float = ZSCORE_THRESHOLD
) -> DataFrame:
    """Return rows matching `is_unusual`, ranked per market by descending absolute `self_zscore`."""
    unusual_moves = scorable.filter(is_unusual(threshold)).selectExpr(*MODEL_COLUMNS)
    return with_row_number(
        unusual_moves, ["market"], ["-abs(self_zscore)", *TICKER_DAY_KEY], "position"
    )


def find_masked_moves(
    scorable: DataFrame,
    clipped_baseline: DataFrame,
    threshold: float = ZSCORE_THRESHOLD,
) -> DataFrame:
    """Return rows that would be unusual if outliers did not inflate the market's standard deviation."""
    baseline = clipped_baseline.select(
        *MARKET_DAY_KEY, "clipped_mean", "clipped_stddev"
    )
    zscore_expr = "try_divide(daily_variation_pct - clipped_mean, clipped_stddev)"
    return (
        scorable.filter(
            f"abs(self_zscore) >= {float(threshold)} AND NOT {is_unusual(threshold)}"
        )
        .join(prepare_lookup_table(baseline), list(MARKET_DAY_KEY))
        .selectExpr("*", f"{evaluate_once(zscore_expr)} AS ratio")
        .selectExpr(*MODEL_COLUMNS, f"{round2('ratio')} AS clipped_zscore")
        .filter(f"abs(clipped_zscore) >= {float(threshold)}")
    )


def find_top_movers(features: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` tickers by absolute market z-score for each market and day."""
    order_by = "abs(daily_market_zscore) DESC, abs(daily_variation_pct) DESC, ticker"
    movers = top_n_per_key(
        features.filter("daily_market_zscore IS NOT NULL"),
        MARKET_DAY_KEY,
        order_by,
        top_n,
    )
    return movers.selectExpr(
        *MARKET_DAY_KEY, "position", "ticker", "today_close", *FEATURES
    )


def compute_daily_stress(
    features: DataFrame,
    threshold: float = ZSCORE_THRESHOLD,
    window: int = ROLLING_WINDOW_SIZE,
) -> DataFrame:
    """Compute the share of tickers per market and day with `abs(self_zscore) >= threshold`.

    Only tickers with a full rolling window and a non-null z-score are eligible.
    """
    daily_counts = aggregate_by(
        features.filter(
            f"rolling_observation = {window:d} AND self_zscore IS NOT NULL"
        ),
        MARKET_DAY_KEY,
        "count(1) AS eligible_tickers",
        f"count_if(self_zscore >= {float(threshold)}) AS up_tickers",
        f"count_if(self_zscore <= {-float(threshold)}) AS down_tickers",
    )
    # Window partitions stay small because each market has one row per day after aggregation.
    rank_expr = (
        "row_number() OVER (PARTITION BY market ORDER BY stress_share DESC, date)"
    )
    return daily_counts.selectExpr(
        "*", "(up_tickers + down_tickers) / eligible_tickers AS stress_share"
    ).selectExpr("*", f"bigint({rank_expr}) AS stress_rank")

"""Approximate quantiles and distinct counts using mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddtape.execution.sizing import prepare_lookup_table
from oddtape.functions.expressions import comma_separated, aggregate_by
from oddtape.operators.screens import is_unusual
from oddtape.settings import FEATURES, ZSCORE_THRESHOLD
from oddtape.tables import MARKET_DAY_KEY

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 4_000

# HyperLogLog sketches use 2^14 registers, for a standard error below 1%.
_REGISTER_BITS = 14

PROFILE_PERCENTS = (1, 3, 25, 50, 75, 97, 99)


def estimate_offsets(scores: DataFrame, percentile: float) -> DataFrame:
    """Estimate the given percentile of `raw_score` per market, and count the rows below it."""
    percentile_expr = (
        f"percentile_approx(raw_score, {percentile / 100}D, {_QUANTILE_ACCURACY})"
    )
    offsets = aggregate_by(scores, ["market"], f"{percentile_expr} AS score_offset")
    return aggregate_by(
        scores.join(prepare_lookup_table(offsets), "market"),
        ["market"],
        "count(1) AS row_count",
        "max(score_offset) AS score_offset",
        "count_if(raw_score < score_offset) AS rows_below",
        "count_if(raw_score <= score_offset) AS rows_at_or_below",
    )


def estimate_feature_quantiles(
    scorable: DataFrame, percentiles: Sequence[int] = PROFILE_PERCENTS
) -> DataFrame:
    """Estimate the given percentiles of every feature, per market and calendar month."""
    probabilities = comma_separated(
        f"{percentile / 100}D" for percentile in percentiles
    )
    monthly_quantiles = aggregate_by(
        scorable.selectExpr("market", "trunc(date, 'month') AS month", *FEATURES),
        ["market", "month"],
        "count(1) AS row_count",
        *(
            f"percentile_approx({feature}, array({probabilities}), {_QUANTILE_ACCURACY}) AS {feature}"
            for feature in FEATURES
        ),
    )
    estimate_structs = comma_separated(
        f"struct('{feature}' AS feature, {percentile:d} AS percentile, row_count,"
        f" {feature}[{index}] AS estimate)"
        for feature in FEATURES
        for index, percentile in enumerate(percentiles)
    )
    return monthly_quantiles.selectExpr(
        "market", "month", f"inline(array({estimate_structs}))"
    )


def daily_ticker_sketches(
    scorable: DataFrame, threshold: float = ZSCORE_THRESHOLD
) -> DataFrame:
    """Build HyperLogLog sketches of all tickers and of those with unusual moves, per market and day."""
    # Hash the ticker first because the sketch ignores empty strings.
    ticker_hash = "xxhash64(ticker)"
    unusual_ticker_hash = f"IF({is_unusual(threshold)}, {ticker_hash}, NULL)"
    return aggregate_by(
        scorable,
        MARKET_DAY_KEY,
        "count(1) AS scored_rows",
        f"hll_sketch_agg({ticker_hash}, {_REGISTER_BITS}) AS scored_sketch",
        f"hll_sketch_agg({unusual_ticker_hash}, {_REGISTER_BITS}) AS unusual_sketch",
    )


def estimate_distinct_tickers(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct tickers per market, by month and overall (`all`)."""
    return aggregate_by(
        daily_sketches.selectExpr(
            "*", "explode(array(left(string(date), 7), 'all')) AS period"
        ),
        ["market", "period"],
        "sum(scored_rows) AS scored_rows",
        "hll_sketch_estimate(hll_union_agg(scored_sketch)) AS scored_tickers",
        "hll_sketch_estimate(hll_union_agg(unusual_sketch)) AS unusual_tickers",
    )

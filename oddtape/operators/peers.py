"""Compare each return with those of the market's other tickers on the same day.

A market-day grows with the number of tickers, so it is never used as a window partition. Its totals
are aggregated and joined back, and each row subtracts its contribution to get leave-one-out stats.

That subtraction must be exact, or one bad price would cause catastrophic cancellation in its peers'
variance. A rounded return is at most 15 digits times a power of ten, so Spark sums the digits for
each power as decimals, and those few rows per day are combined as arbitrary-precision integers.
Only a day's minimum or maximum return can account for half its variance. Those are also subtracted
as integers; for all others, doubles lose at most one bit of precision.
"""

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from oddtape.execution.sizing import prepare_lookup_table
from oddtape.functions.expressions import evaluate_once, aggregate_by
from oddtape.functions.numeric import basis_point_digits, basis_point_scale, round2
from oddtape.kernels.day_totals import (
    BASELINES_SCHEMA,
    MOMENTS_SCHEMA,
    baselines,
    moments,
)
from oddtape.tables import MARKET_DAY_KEY

_DIGITS_AS_DECIMAL = "CAST(digits AS decimal(15, 0))"

# Aggregates over returns with the same `scale`. Requires the columns added by `with_digits`.
DIGIT_AGGREGATES = (
    "count(digits) AS returns",
    "min(digits) AS low",
    "max(digits) AS high",
    f"sum({_DIGITS_AS_DECIMAL}) AS total",
    f"sum({_DIGITS_AS_DECIMAL} * {_DIGITS_AS_DECIMAL}) AS squares",
)


def with_digits(returns: DataFrame) -> DataFrame:
    """Add `digits` and `scale`: the return is `digits` times 10^`scale` basis points."""
    return returns.selectExpr(
        "*",
        f"{basis_point_digits('daily_variation_pct')} AS digits",
        f"{basis_point_scale('daily_variation_pct')} AS scale",
    )


def market_day_moments(returns: DataFrame) -> DataFrame:
    """Compute each market-day's bar count and the count, sum and sum of squares of its returns."""
    return _aggregate_market_days(with_digits(returns)).mapInArrow(
        moments, from_arrow_schema(MOMENTS_SCHEMA)
    )


def with_peer_stats(returns: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Add the peers' count, mean, population variance and deviation, and `daily_market_zscore`.

    `returns` must hold whole market-days. It is scanned twice, so it should be stored. If it holds
    only some of their rows, `among` gives the whole market-days, and each is scanned once.
    """

    def build_stat_expr(statistic: str, fallback_expr: str) -> str:
        return f"""CASE digits WHEN lowest.digits THEN lowest.{statistic}
            WHEN highest.digits THEN highest.{statistic} ELSE {fallback_expr} END"""

    digits_df = with_digits(returns)
    population_df = digits_df if among is None else with_digits(among)
    day_baselines = _aggregate_market_days(population_df).mapInArrow(
        baselines, from_arrow_schema(BASELINES_SCHEMA)
    )
    variance_expr = "try_divide(spread, peer_count * 10000D * peer_count) * unit * unit"
    stddev_expr = "try_divide(sqrt(spread), peer_count * 100D) * unit"
    zscore_expr = build_stat_expr("ratio", "try_divide(distance, sqrt(spread))")
    return (
        digits_df.join(prepare_lookup_table(day_baselines), [*MARKET_DAY_KEY, "scale"])
        .selectExpr(
            "*",
            "return_count - int(digits IS NOT NULL) AS peer_count",
            "return_count * (digits * to_units - centre) - day_offset AS distance",
        )
        .selectExpr(
            "*",
            "try_divide(peer_count * day_spread - distance * distance, return_count) AS spread",
        )
        .selectExpr("*", f"{evaluate_once(zscore_expr)} AS ratio")
        .selectExpr(
            *returns.columns,
            "peer_count",
            "try_divide(near_total - digits, peer_count * 100D) * step + rest_mean AS peer_mean",
            f"{build_stat_expr('variance', variance_expr)} AS peer_variance",
            f"{build_stat_expr('stddev', stddev_expr)} AS peer_stddev",
            f"{round2('ratio')} AS daily_market_zscore",
        )
    )


def with_peer_zscore(returns: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Add `daily_market_zscore` alone; see `with_peer_stats`."""
    stats = with_peer_stats(returns, among)
    return stats.drop("peer_count", "peer_mean", "peer_variance", "peer_stddev")


def _aggregate_market_days(df: DataFrame) -> DataFrame:
    """Collect each market-day's per-scale aggregates into `parts`. A double has under 300 scales."""
    partial_aggregates = aggregate_by(
        df, [*MARKET_DAY_KEY, "scale"], "count(1) AS bars", *DIGIT_AGGREGATES
    )
    partial_struct = "struct(scale, bars, returns, low, high, total, squares)"
    return aggregate_by(
        partial_aggregates, MARKET_DAY_KEY, f"collect_list({partial_struct}) AS parts"
    )

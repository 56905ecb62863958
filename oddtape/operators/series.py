"""Compute returns and rolling statistics over each ticker's history.

The input has one row per ticker and date, so window partition size is bounded by the number of
dates. All steps use the same partitioning and ordering, and share one shuffle and one sort.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddtape.functions.numeric import to_basis_points, round2
from oddtape.settings import ROLLING_WINDOW_SIZE

_TICKER_WINDOW_SPEC = "PARTITION BY ticker ORDER BY date"
OVER_HISTORY = f"OVER ({_TICKER_WINDOW_SPEC})"

# Scaling by a power of two loses no precision and prevents overflow when squaring extreme returns.
_DOWNSCALE_FACTOR = f"{2.0**-500!r}D"


def with_bar_number(bars: DataFrame) -> DataFrame:
    """Add `bar_number`, the 1-based row number within each ticker, ordered by date."""
    return bars.selectExpr("*", f"row_number() {OVER_HISTORY} AS bar_number")


def _with_percent_change(
    bars: DataFrame, price_col: str, lag_col: str, change_col: str
) -> DataFrame:
    """Add the previous row's `price_col` as `lag_col` and the rounded percent change as `change_col`."""
    return (
        bars.selectExpr("*", f"lag({price_col}) {OVER_HISTORY} AS {lag_col}")
        .selectExpr(
            "*", f"try_divide({price_col} - {lag_col}, {lag_col}) * 100 AS unrounded"
        )
        .selectExpr("* EXCEPT (unrounded)", f"{round2('unrounded')} AS {change_col}")
    )


def with_returns(bars: DataFrame) -> DataFrame:
    """Rename `close` to `today_close`, and add `yesterday_close` and `daily_variation_pct`.

    `yesterday_close` comes from the previous row, regardless of date gaps. The return is null if
    either close is null, the previous close is zero or the result is not finite.
    """
    closes = bars.withColumnRenamed("close", "today_close")
    return _with_percent_change(
        closes, "today_close", "yesterday_close", "daily_variation_pct"
    )


def with_both_returns(bars: DataFrame) -> DataFrame:
    """Apply `with_returns` and add the return of `adjusted_close` as `adjusted_variation_pct`."""
    return _with_percent_change(
        with_returns(bars),
        "adjusted_close",
        "yesterday_adjusted",
        "adjusted_variation_pct",
    )


def with_trailing_windows(returns: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Compute rolling return statistics over the `w` preceding rows, for each window size `w`.

    Adds `observations_w`, `mean_w`, the sample `stddev_w` and the current return's rounded `zscore_w`.

    In basis points, `scaled_variance` = count^2 * population variance is an integer. Rounding it
    removes floating-point error from the variance, so a constant window has a standard deviation
    of exactly 0 and a z-score on a rounding tie is rounded correctly.
    """
    if not window_sizes or min(window_sizes) < 1:
        raise ValueError(f"window lengths must be positive, got {list(window_sizes)}")
    moment_exprs = []
    zscore_exprs = []
    output_exprs = []
    for size in dict.fromkeys(window_sizes):
        over_clause = f"OVER ({_TICKER_WINDOW_SPEC} ROWS BETWEEN {size:d} PRECEDING AND 1 PRECEDING)"
        n, total, variance, raw_zscore = (
            f"{prefix}_{size}"
            for prefix in ("observations", "total", "variance", "ratio")
        )
        scaled_variance = (
            f"rint({variance} / {_DOWNSCALE_FACTOR} / {_DOWNSCALE_FACTOR} * {n} * {n})"
        )
        # Skip rounding where the scaled variance could overflow; such values have no fractional part.
        may_overflow = f"{variance} > 1e-100"
        fallback_stddev = f"sqrt({variance} * {n} / ({n} - 1))"
        moment_exprs += [
            f"count(points) {over_clause} AS {n}",
            f"sum(points) {over_clause} AS {total}",
            f"var_pop(points * {_DOWNSCALE_FACTOR}) {over_clause} AS {variance}",
        ]
        zscore_exprs.append(
            f"""try_divide({n} * points - {total}, IF({may_overflow}, {n} * {fallback_stddev} / {_DOWNSCALE_FACTOR},
                sqrt(try_divide({scaled_variance} * {n}, {n} - 1)))) AS {raw_zscore}"""
        )
        output_exprs += [
            n,
            f"try_divide({total}, {n} * 100) AS mean_{size}",
            f"""IF({may_overflow}, {fallback_stddev} / {_DOWNSCALE_FACTOR},
                sqrt(try_divide({scaled_variance}, {n} * ({n} - 1)))) / 100 AS stddev_{size}""",
            f"{round2(raw_zscore)} AS zscore_{size}",
        ]
    return (
        returns.selectExpr("*", f"{to_basis_points('daily_variation_pct')} AS points")
        .selectExpr("*", *moment_exprs)
        .selectExpr("*", *zscore_exprs)
        .selectExpr(*returns.columns, *output_exprs)
    )


def with_trailing_stats(
    returns: DataFrame, window: int = ROLLING_WINDOW_SIZE
) -> DataFrame:
    """Add the count, mean and standard deviation of the trailing returns, and `self_zscore`."""
    return with_trailing_windows(returns, [window]).withColumnsRenamed(
        {
            f"observations_{window}": "rolling_observation",
            f"mean_{window}": "rolling_avg_variation",
            f"stddev_{window}": "rolling_stddev_variation",
            f"zscore_{window}": "self_zscore",
        }
    )


def with_self_zscore(
    returns: DataFrame, window: int = ROLLING_WINDOW_SIZE
) -> DataFrame:
    """Add only `rolling_observation` and `self_zscore`; see `with_trailing_stats`."""
    stats = with_trailing_stats(returns, window)
    return stats.drop("rolling_avg_variation", "rolling_stddev_variation")


def with_own_features(bars: DataFrame, window: int = ROLLING_WINDOW_SIZE) -> DataFrame:
    """Add the per-ticker features: daily return, rolling observation count and `self_zscore`."""
    return with_self_zscore(with_returns(bars).drop("yesterday_close"), window)

"""Quality checks for bars that would distort features: invalid values, gaps, stale prices, splits."""

from pyspark.sql import DataFrame

from oddtape.execution.scratch import materialize
from oddtape.execution.sizing import prepare_lookup_table
from oddtape.functions.numeric import to_basis_points
from oddtape.operators.series import OVER_HISTORY, with_bar_number, with_both_returns
from oddtape.settings import ROLLING_WINDOW_SIZE
from oddtape.tables import MARKET_DAY_KEY, TICKER_DAY_KEY


def with_status(bars: DataFrame) -> DataFrame:
    """Add `status`: the first failed validation rule, or `ok`. Only date and close are required."""
    # Spark orders NaN above infinity, so this also catches NaN.
    has_invalid_price = " OR ".join(
        f"{name} <= 0 OR {name} >= double('inf')"
        for name in ("open", "high", "low", "close")
    )
    return bars.selectExpr(
        "*",
        f"""CASE WHEN date IS NULL THEN 'no_date'
                 WHEN close IS NULL THEN 'no_close'
                 WHEN {has_invalid_price} THEN 'bad_price'
                 WHEN high < low THEN 'bad_range'
                 WHEN volume < 0 THEN 'bad_volume'
                 ELSE 'ok' END AS status""",
    )


def find_missing_trading_days(closes: DataFrame) -> DataFrame:
    """Find gaps of one or more trading days between a ticker's consecutive bars.

    A trading day is a weekday on which at least one ticker in the market has a close.
    """
    ticker_days = materialize(
        closes.filter("close IS NOT NULL AND weekday(date) < 5").drop("close")
    )
    calendar = (
        ticker_days.select(*MARKET_DAY_KEY)
        .distinct()
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY market ORDER BY date) AS day_number"
        )
    )
    over_dates = "OVER (PARTITION BY ticker, market ORDER BY date)"
    return (
        ticker_days.join(prepare_lookup_table(calendar), list(MARKET_DAY_KEY))
        .selectExpr(
            "market",
            "ticker",
            f"lag(date) {over_dates} AS last_date_before",
            "date AS first_date_after",
            f"bigint(day_number - lag(day_number) {over_dates} - 1) AS missing_days",
        )
        .filter("missing_days > 0")
    )


def find_stale_runs(
    closes: DataFrame, min_bars: int = ROLLING_WINDOW_SIZE + 1
) -> DataFrame:
    """Find runs of at least `min_bars` (two or more) consecutive bars with the same close.

    Only the first and last bar of each run are kept, so `lead` pairs each start with its end.
    """
    run_boundaries = (
        with_bar_number(closes)
        .selectExpr(
            "*",
            f"(close = lag(close) {OVER_HISTORY}) IS TRUE AS repeats_previous",
            f"(close = lead(close) {OVER_HISTORY}) IS TRUE AS is_repeated",
            f"lead(date) {OVER_HISTORY} IS NULL AS is_last",
        )
        .filter("repeats_previous != is_repeated")
    )
    return (
        run_boundaries.selectExpr(
            "market",
            "ticker",
            "date AS start_date",
            f"lead(date) {OVER_HISTORY} AS end_date",
            f"bigint(lead(bar_number) {OVER_HISTORY} - bar_number + 1) AS bar_count",
            "close",
            f"lead(is_last) {OVER_HISTORY} AS ongoing",
            "is_repeated",
        )
        .filter(f"is_repeated AND bar_count >= {min_bars:d}")
        .drop("is_repeated")
    )


def find_price_spikes(closes: DataFrame, min_factor: float = 5) -> DataFrame:
    """Find closes at least `min_factor` times above, or below, both adjacent positive closes.

    A real jump or a split persists. A price that reverts immediately is almost surely a feed error.
    """
    adjacent_closes = closes.filter("close > 0 AND close < double('inf')").selectExpr(
        "market",
        *TICKER_DAY_KEY,
        f"lag(close) {OVER_HISTORY} AS previous_close",
        "close",
        f"lead(close) {OVER_HISTORY} AS next_close",
    )
    factor = f"{float(min_factor)}D"
    direction_expr = f"""CASE
        WHEN close >= {factor} * previous_close AND close >= {factor} * next_close THEN 'up'
        WHEN {factor} * close <= previous_close AND {factor} * close <= next_close THEN 'down'
    END"""
    return adjacent_closes.selectExpr("*", f"{direction_expr} AS direction").filter(
        "direction IS NOT NULL"
    )


def find_suspected_splits(closes: DataFrame, min_gap_pct: float = 10) -> DataFrame:
    """Find days whose raw and adjusted returns differ by at least `min_gap_pct` percentage points."""
    returns = with_both_returns(closes)
    gap_bps = f"({to_basis_points('daily_variation_pct')} - {to_basis_points('adjusted_variation_pct')})"
    return returns.selectExpr(
        "market",
        *TICKER_DAY_KEY,
        "daily_variation_pct",
        "adjusted_variation_pct",
        f"{gap_bps} / 100 AS gap_pct",
    ).filter(f"abs(gap_pct) >= {float(min_gap_pct)}")

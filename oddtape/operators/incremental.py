"""Compute incremental changes to stored tables from a batch of new, late or corrected bars.

Each step returns only changed rows, so reapplying a batch is a no-op. Stored tables include their
`month` column, and are filtered to the months, days and keys that a step needs before any shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddtape.execution.probing import with_keys, without_keys
from oddtape.execution.sizing import CheckpointResult, checkpoint_with_metrics
from oddtape.functions.dates import to_year_month
from oddtape.functions.expressions import comma_separated, aggregate_by
from oddtape.operators.peers import market_day_moments, with_peer_zscore
from oddtape.operators.series import OVER_HISTORY
from oddtape.operators.versions import VERSION_ORDER, get_current_bars
from oddtape.tables import MARKET_DAY_KEY, TICKER_DAY_KEY

_MONTH = to_year_month("date")
_TICKER_MONTH = ["ticker", "month"]

# Predicates for revised rows that change market-day totals; the second excludes inserts.
_RETURN_CHANGED = """(market IS DISTINCT FROM was.market
    OR daily_variation_pct IS DISTINCT FROM was.daily_variation_pct)"""
_STORED_RETURN_CHANGED = f"was IS NOT NULL AND {_RETURN_CHANGED}"


def materialize_with_date_metrics(df: DataFrame) -> CheckpointResult:
    """Materialize `df` and collect its distinct days and months for `filter_by_keys`."""
    return checkpoint_with_metrics(
        df, "collect_set(unix_date(date)) AS days", f"collect_set({_MONTH}) AS months"
    )


def filter_by_keys(
    stored_df: DataFrame, lookup: CheckpointResult, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows that match `lookup` on `keys`, which must include the date."""
    date_list = comma_separated(
        f"date_from_unix_date({day})" for day in sorted(lookup.metrics["days"])
    )
    pruned_df = (
        _filter_by_months(stored_df, lookup)
        .drop("month")
        .filter(f"date IN ({date_list or 'NULL'})")
    )
    return with_keys(pruned_df, lookup, keys)


def select_bars_to_upsert(stored_df: DataFrame, updates: DataFrame) -> CheckpointResult:
    """Return updates that are new or supersede a stored bar, with `action` `inserted` or `updated`."""
    version_struct = f"struct({comma_separated(VERSION_ORDER)})"
    incoming_bars = materialize_with_date_metrics(get_current_bars(updates))
    stored_versions = filter_by_keys(
        stored_df, incoming_bars, TICKER_DAY_KEY
    ).selectExpr(*TICKER_DAY_KEY, f"{version_struct} AS held")
    return checkpoint_with_metrics(
        incoming_bars.rows.join(
            incoming_bars.as_join_side(stored_versions), list(TICKER_DAY_KEY), "left"
        )
        .filter(f"held IS NULL OR {version_struct} > held")
        .selectExpr(
            *updates.columns, "IF(held IS NULL, 'inserted', 'updated') AS action"
        )
    )


def build_calendar(df: DataFrame) -> DataFrame:
    """Build a bitmask of the `days` that have a row, per `ticker` and `month`."""
    ticker_dates = df.selectExpr("ticker", "date", f"{_MONTH} AS month")
    return aggregate_by(
        ticker_dates, _TICKER_MONTH, "bit_or(shiftleft(1L, day(date))) AS days"
    )


def find_affected_months(
    stored_calendar: DataFrame, bars: CheckpointResult, lookback: int
) -> CheckpointResult:
    """Find the ticker-months containing one of `bars` or a row up to `lookback` rows either side.

    `days` includes the incoming bars, and `has_grown` flags months in which they add a day. The
    calendar records gaps of any length and each ticker's first date, so no history scan is needed.
    """
    tickers = bars.as_join_side(bars.rows.select("ticker").distinct())
    affected_calendar = stored_calendar.join(tickers, "ticker", "semi")
    incoming_calendar = build_calendar(bars.rows).withColumnRenamed("days", "fresh")
    merged_calendar = aggregate_by(
        affected_calendar.unionByName(incoming_calendar, allowMissingColumns=True),
        _TICKER_MONTH,
        "bit_or(coalesce(days, fresh)) AS days",
        "bit_or(coalesce(days, fresh)) IS DISTINCT FROM bit_or(days) AS has_grown",
        "bit_or(fresh) AS fresh",
    )
    over_months_asc = "OVER (PARTITION BY ticker ORDER BY month)"
    over_months_desc = "OVER (PARTITION BY ticker ORDER BY month DESC)"
    first_incoming_row = "first_row + bit_count(days & ((fresh & -fresh) - 1))"
    last_incoming_row = "last_row - bit_count(shiftright(days, length(bin(fresh))))"
    affected_months = (
        merged_calendar.selectExpr(
            "*", f"sum(bit_count(days)) {over_months_asc} AS last_row"
        )
        .selectExpr("*", "last_row - bit_count(days) + 1 AS first_row")
        .selectExpr(
            *merged_calendar.columns,
            f"first_row - max({last_incoming_row}) {over_months_asc} AS rows_after",
            f"min({first_incoming_row}) {over_months_desc} - last_row AS rows_before",
        )
        .filter(f"least(rows_after, rows_before) <= {lookback:d}")
        .select(*_TICKER_MONTH, "days", "has_grown")
    )
    return checkpoint_with_metrics(
        affected_months, "collect_set(month) AS months", "count_if(has_grown) AS grown"
    )


def compute_series_changes(
    stored_df: DataFrame,
    bars: CheckpointResult,
    affected_months: CheckpointResult,
    transform: Callable[[DataFrame], DataFrame],
    lookback: int,
) -> CheckpointResult:
    """Return the rows of a stored per-ticker series that upserting `bars` adds or changes.

    `transform` computes the series columns from `close`, using at most `lookback` preceding rows.
    It runs on `affected_months`. Stored columns that it does not produce keep their values. `was`
    holds the stored row, if any; the `displaced` metric counts those whose market or return changes.
    """
    columns = stored_df.drop("month").columns
    value_columns = [name for name in columns if name not in TICKER_DAY_KEY]
    passthrough_columns = [name for name in value_columns if name in bars.rows.columns]
    history_df = with_keys(
        _filter_by_months(stored_df, affected_months), affected_months, _TICKER_MONTH
    ).selectExpr(
        *TICKER_DAY_KEY,
        *passthrough_columns,
        "today_close AS close",
        "false AS is_fresh",
        f"struct({comma_separated(value_columns)}) AS was",
    )
    incoming_df = bars.rows.selectExpr(
        *TICKER_DAY_KEY,
        *passthrough_columns,
        "close",
        "true AS is_fresh",
        "NULL AS was",
    )
    # An incoming bar sorts right after the stored row that it replaces, and inherits its `was`.
    over_versions = "OVER (PARTITION BY ticker ORDER BY date, is_fresh)"
    merged_df = (
        history_df.unionByName(incoming_df)
        .selectExpr(
            "* EXCEPT (was)",
            f"IF(date = lag(date) {over_versions}, lag(was) {over_versions}, was) AS was",
            f"date <=> lead(date) {over_versions} AS is_replaced",
        )
        .filter("NOT is_replaced")
        .selectExpr("*", f"row_number() {OVER_HISTORY} AS place")
        .selectExpr(
            "*", f"place - max(IF(is_fresh, place, NULL)) {OVER_HISTORY} AS since_fresh"
        )
    )
    derived_df = transform(merged_df)
    derived_columns = derived_df.columns
    affected_df = derived_df.filter(f"since_fresh <= {lookback:d}").selectExpr(
        *(name if name in derived_columns else f"was.{name}" for name in columns), "was"
    )
    changed_df = affected_df.filter(
        f"struct({comma_separated(value_columns)}) IS DISTINCT FROM was"
    )
    return checkpoint_with_metrics(
        changed_df, f"count_if({_STORED_RETURN_CHANGED}) AS displaced"
    )


def upsert_series(
    stored_df: DataFrame,
    updates: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert `updates` and recompute the full per-ticker series, for when most rows may change.

    Deduplicating each day's versions and `transform` share one shuffle and one sort. If a version
    is replayed, the stored row takes precedence.
    """
    stored_bars = stored_df.withColumnRenamed("today_close", "close").select(
        updates.columns
    )
    over_versions = f"OVER (PARTITION BY ticker ORDER BY date, {comma_separated(VERSION_ORDER)}, is_stored)"
    return transform(
        stored_bars.selectExpr("*", "true AS is_stored")
        .unionByName(get_current_bars(updates).selectExpr("*", "false AS is_stored"))
        .selectExpr("*", f"date <=> lead(date) {over_versions} AS is_replaced")
        .filter("NOT is_replaced")
        .select(updates.columns)
    )


def compute_feature_changes(
    stored_df: DataFrame, series_changes: CheckpointResult
) -> CheckpointResult:
    """Return the feature rows changed by `series_changes`, labelled `new` or `restated`.

    A revised return affects every peer on its market-day. Those market-days are scanned in place,
    once for their totals and once for the z-scores. Superseded rows are looked up only among the
    few whose z-score changes.
    """
    columns = stored_df.drop("month").columns
    changed_days = _find_changed_market_days(series_changes)
    labelled_df = series_changes.rows.selectExpr(
        *columns, "IF(was IS NULL, 'new', 'restated') AS change"
    )
    candidates = filter_by_keys(stored_df, changed_days, MARKET_DAY_KEY).unionByName(
        labelled_df, allowMissingColumns=True
    )
    rescored_df = with_peer_zscore(
        candidates.withColumnRenamed("daily_market_zscore", "old_zscore"),
        among=_get_updated_returns(stored_df, series_changes, changed_days),
    )
    changed_keys = series_changes.as_join_side(
        series_changes.rows.selectExpr(*TICKER_DAY_KEY, "true AS is_own")
    )
    # Use an outer join, because Spark would push an anti join below the filter.
    restated_peers = (
        rescored_df.filter(
            "change IS NULL AND daily_market_zscore IS DISTINCT FROM old_zscore"
        )
        .join(changed_keys, list(TICKER_DAY_KEY), "left")
        .filter("is_own IS NULL")
        .selectExpr(*columns, "'restated' AS change")
    )
    changed_day_rows = rescored_df.filter("change IS NOT NULL").select(
        labelled_df.columns
    )
    unchanged_day_rows = labelled_df.join(
        changed_days.as_join_side(), list(MARKET_DAY_KEY), "left_anti"
    )
    return materialize_with_date_metrics(
        restated_peers.unionByName(changed_day_rows).unionByName(unchanged_day_rows)
    )


def compute_moment_changes(
    stored_returns: DataFrame, series_changes: CheckpointResult
) -> DataFrame:
    """Recompute moments for market-days affected by `series_changes`; null where no bars remain."""
    changed_days = _find_changed_market_days(series_changes)
    moments = market_day_moments(
        _get_updated_returns(stored_returns, series_changes, changed_days)
    )
    return changed_days.rows.join(
        changed_days.as_join_side(moments), list(MARKET_DAY_KEY), "left"
    )


def _filter_by_months(stored_df: DataFrame, lookup: CheckpointResult) -> DataFrame:
    return stored_df.filter(F.col("month").isin(sorted(lookup.metrics["months"])))


def _find_changed_market_days(series_changes: CheckpointResult) -> CheckpointResult:
    """Find the market-days on which a bar is added or removed, or a return changes."""
    changed_returns = series_changes.rows.filter(_RETURN_CHANGED)
    market_days = changed_returns.selectExpr(
        "explode(array(market, was.market)) AS market", "date"
    )
    return materialize_with_date_metrics(
        market_days.filter("market IS NOT NULL").distinct()
    )


def _get_updated_returns(
    stored_df: DataFrame,
    series_changes: CheckpointResult,
    changed_days: CheckpointResult,
) -> DataFrame:
    """Get all returns on `changed_days` after applying `series_changes`.

    Most changed rows are inserts or keep their return, so they need no lookup in the stored table.
    """
    columns = [*MARKET_DAY_KEY, "daily_variation_pct"]
    replacements = CheckpointResult(
        series_changes.rows.filter(_STORED_RETURN_CHANGED),
        series_changes.metrics["displaced"],
        {},
    )
    unchanged_df = without_keys(
        filter_by_keys(stored_df, changed_days, MARKET_DAY_KEY),
        replacements,
        TICKER_DAY_KEY,
    )
    return unchanged_df.select(columns).unionByName(
        series_changes.rows.filter(_RETURN_CHANGED).select(columns)
    )

"""Deduplicate fetched bar versions, build their revision history and measure arrival lag.

A frequently polled ticker can heavily skew the data, even within a single day, so no operator here
shuffles all versions of a bar to one task without counting them first.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddtape.execution.scratch import materialize
from oddtape.execution.sizing import prepare_lookup_table, checkpoint_with_metrics
from oddtape.functions.expressions import comma_separated, aggregate_by
from oddtape.operators.ordering import partition_by_range, keep_last_per_key
from oddtape.tables import BAR_FIELDS, BAR_HISTORY, MARKET_DAY_KEY, TICKER_DAY_KEY

# Sort key for a bar's versions, oldest first.
VERSION_ORDER = ("fetched_at", "bar_id")

# The version columns needed to compute returns and features.
CLOSE_VERSION_COLUMNS = ("market", *TICKER_DAY_KEY, "close", *VERSION_ORDER)

_MAX_VERSIONS_PER_TASK = 20_000

# Up to this ratio, a bar's raw versions take no more space in a task than its aggregated row.
_MAX_VERSIONS_PER_BAR = 1.2

# Enough hash buckets that a hot ticker collides with few other tickers.
_MIN_TICKER_BUCKETS = 256


def get_current_bars(versions: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest version of each dated bar. Nulls are not filled from older versions.

    The columns in `per` are added to the deduplication key.
    """
    return keep_last_per_key(
        versions.filter("date IS NOT NULL"), [*TICKER_DAY_KEY, *per], VERSION_ORDER
    )


def get_current_closes(versions: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Like `get_current_bars`, but read and return only each bar's market and close.

    Deduplication shares the shuffle and sort by ticker that computing returns already needs. Only
    hot tickers are pre-aggregated. Detecting and splitting them out takes two extra scans, so
    `versions` should be materialized.
    """
    dated_versions = versions.filter("date IS NOT NULL").selectExpr(
        *CLOSE_VERSION_COLUMNS, *per
    )
    is_hot = _build_hot_ticker_filter(dated_versions)
    if is_hot is None:
        return get_current_bars(dated_versions, per).drop(*VERSION_ORDER)
    hot_closes = get_current_bars(dated_versions.filter(is_hot), per).drop(
        *VERSION_ORDER
    )
    dedup_cols = ["date", *per]
    order_by = [*dedup_cols, *VERSION_ORDER, "market", "close"]
    over_clause = f"OVER (PARTITION BY ticker ORDER BY {comma_separated(order_by)})"
    is_replaced = " AND ".join(
        f"{name} <=> lead({name}) {over_clause}" for name in dedup_cols
    )
    return (
        dated_versions.filter(~is_hot)
        .unionByName(hot_closes, allowMissingColumns=True)
        .selectExpr(*hot_closes.columns, f"{is_replaced} AS is_replaced")
        .filter("NOT is_replaced")
        .drop("is_replaced")
    )


def _build_hot_ticker_filter(dated_versions: DataFrame) -> Column | None:
    """Return a filter for hot tickers (many versions per bar), or None if they account for most bars.

    Tickers are counted by hash bucket, so the collected result does not grow with ticker cardinality.
    There are at least as many buckets as shuffle partitions, so a non-hot bucket cannot overload a task.
    """
    num_partitions = int(
        dated_versions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_expr = f"pmod(hash(ticker), {max(num_partitions, _MIN_TICKER_BUCKETS)})"
    bucket_counts = aggregate_by(
        dated_versions.selectExpr(*TICKER_DAY_KEY, f"{bucket_expr} AS number"),
        ["number"],
        "count(1) AS versions",
        f"approx_count_distinct(xxhash64({comma_separated(TICKER_DAY_KEY)})) AS bars",
    ).collect()
    hot_buckets = [
        bucket
        for bucket in bucket_counts
        if bucket.versions > _MAX_VERSIONS_PER_BAR * bucket.bars
    ]
    if 2 * sum(bucket.bars for bucket in hot_buckets) > sum(
        bucket.bars for bucket in bucket_counts
    ):
        return None
    return F.expr(bucket_expr).isin(sorted(bucket.number for bucket in hot_buckets))


def get_current_and_as_of_closes(versions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return current closes, each with the last market and close `known` before `cutoff` (UTC), if any."""
    # This flag sorts consistently with `fetched_at`, including nulls, so a bar's last row is current.
    is_later = f"fetched_at >= TIMESTAMP_NTZ '{cutoff.isoformat()}' AS is_later"
    over_clause = "OVER (PARTITION BY ticker ORDER BY date, is_later)"
    previous_expr = f"struct(lag(market) {over_clause} AS market, lag(close) {over_clause} AS close)"
    as_of_expr = f"""CASE WHEN NOT is_later THEN struct(market, close)
        WHEN date = lag(date) {over_clause} AND NOT lag(is_later) {over_clause} THEN {previous_expr} END"""
    return (
        get_current_closes(versions.selectExpr("*", is_later), per=["is_later"])
        .selectExpr(
            "*",
            f"{as_of_expr} AS known",
            f"date <=> lead(date) {over_clause} AS is_replaced",
        )
        .filter("NOT is_replaced")
        .drop("is_later", "is_replaced")
    )


def upsert_closes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Like `get_current_closes` over both inputs, preferring `existing` when a version is replayed."""
    combined = existing.selectExpr(
        *CLOSE_VERSION_COLUMNS, "true AS is_stored"
    ).unionByName(updates.selectExpr(*CLOSE_VERSION_COLUMNS, "false AS is_stored"))
    order_by = [*VERSION_ORDER, "is_stored"]
    return keep_last_per_key(
        combined.filter("date IS NOT NULL"), TICKER_DAY_KEY, order_by
    ).drop(*order_by)


def get_current_bars_with_counts(versions: DataFrame) -> DataFrame:
    """Return the latest version of each bar with its distinct version count."""
    return aggregate_by(
        versions.filter("date IS NOT NULL").distinct(),
        TICKER_DAY_KEY,
        f"max(struct({comma_separated([*VERSION_ORDER, 'market', *BAR_FIELDS])})) AS newest",
        "count(1) AS version_count",
    ).selectExpr(
        "newest.market",
        *TICKER_DAY_KEY,
        *(f"newest.{name}" for name in (*BAR_FIELDS, "bar_id", "fetched_at")),
        "version_count",
    )


def compute_arrival_lag(versions: DataFrame) -> DataFrame:
    """Count late-arriving and corrected bars per market and day, with the maximum lags in days."""
    bar_lags = aggregate_by(
        versions.filter("date IS NOT NULL"),
        ["market", *TICKER_DAY_KEY],
        "datediff(date(min(fetched_at)), date) AS first_lag",
        "datediff(date(max(fetched_at)), date) AS last_lag",
        "min(close) != max(close) OR count(close) NOT IN (0, count(1)) AS corrected",
    )
    return aggregate_by(
        bar_lags,
        MARKET_DAY_KEY,
        "count(1) AS bar_count",
        "count_if(first_lag > 0) AS late_bars",
        "count_if(corrected) AS corrected_bars",
        "max(first_lag) AS max_first_lag",
        "max(last_lag) AS max_last_lag",
    )


def build_revision_history(
    versions: DataFrame, max_versions: int = _MAX_VERSIONS_PER_TASK
) -> DataFrame:
    """Build an SCD Type 2 history: one row per change to a bar's values, with its validity interval.

    To handle skew, bars with more than `max_versions` rows are range-partitioned into slices. The
    slice histories are computed in parallel and then merged in order.
    """
    dated_versions = versions.filter("date IS NOT NULL").selectExpr(
        *TICKER_DAY_KEY, *VERSION_ORDER, *BAR_FIELDS
    )
    version_counts = aggregate_by(
        dated_versions, TICKER_DAY_KEY, "count(1) AS versions"
    )
    hot_keys = checkpoint_with_metrics(
        version_counts.filter(f"versions > {max_versions:d}").drop("versions")
    )
    if not hot_keys.count:
        return _drop_unchanged_versions(dated_versions, TICKER_DAY_KEY).selectExpr(
            *BAR_HISTORY.columns
        )
    regular_rows = dated_versions.join(
        hot_keys.as_join_side(), list(TICKER_DAY_KEY), "left_anti"
    )
    hot_rows = dated_versions.join(
        hot_keys.as_join_side(), list(TICKER_DAY_KEY), "left_semi"
    ).distinct()
    partitioned = partition_by_range(hot_rows, [*TICKER_DAY_KEY, *VERSION_ORDER]).drop(
        "slice_row"
    )
    hot_history = _merge_slice_histories(
        materialize(_drop_unchanged_versions(partitioned, [*TICKER_DAY_KEY, "slice"]))
    )
    return (
        _drop_unchanged_versions(regular_rows, TICKER_DAY_KEY)
        .selectExpr(*BAR_HISTORY.columns)
        .unionByName(hot_history)
    )


def _drop_unchanged_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep versions that differ from the previous one for their key. This also drops exact duplicates."""
    over_clause = f"OVER (PARTITION BY {comma_separated(keys)} ORDER BY {comma_separated(VERSION_ORDER)})"
    bar_struct = f"struct({comma_separated(BAR_FIELDS)})"
    return (
        versions.selectExpr(
            "*",
            f"{bar_struct} IS DISTINCT FROM lag({bar_struct}) {over_clause} AS differs",
        )
        .filter("differs")
        .selectExpr(
            *keys,
            f"bigint(row_number() {over_clause}) AS revision",
            "bar_id",
            *BAR_FIELDS,
            "fetched_at AS valid_from",
            f"lead(fetched_at) {over_clause} AS valid_to",
        )
    )


def _merge_slice_histories(slice_histories: DataFrame) -> DataFrame:
    """Merge the histories of a bar's consecutive slices into one.

    If a slice's first row has the same values as the previous slice's last row, it belongs to the
    same revision and is dropped.
    """
    slice_keys = [*TICKER_DAY_KEY, "slice"]
    bar_struct = f"struct({comma_separated(BAR_FIELDS)})"
    slice_window = f"PARTITION BY {comma_separated(TICKER_DAY_KEY)} ORDER BY slice"
    later_slices_window = (
        f"{slice_window} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    first_change_expr = "IF(dropped = 1, second_start, first_start)"
    slice_boundaries = (
        aggregate_by(
            slice_histories,
            slice_keys,
            "count(1) AS revisions",
            f"min_by({bar_struct}, revision) AS opening",
            f"max_by({bar_struct}, revision) AS closing",
            "min(valid_from) AS first_start",
            "min(valid_to) AS second_start",
        )
        .selectExpr(
            "*", f"int(opening <=> lag(closing) OVER ({slice_window})) AS dropped"
        )
        .selectExpr(
            *slice_keys,
            "dropped",
            f"sum(revisions - dropped) OVER ({slice_window}) - revisions AS shift",
            f"min({first_change_expr}) OVER ({later_slices_window}) AS next_change",
        )
    )
    return (
        slice_histories.join(prepare_lookup_table(slice_boundaries), slice_keys)
        .filter("revision > dropped")
        .selectExpr(
            *TICKER_DAY_KEY,
            "revision + shift AS revision",
            "bar_id",
            *BAR_FIELDS,
            "valid_from",
            "coalesce(valid_to, next_change) AS valid_to",
        )
    )

"""Parse the JSON feed, in which each response holds one ticker's bars in a nested array."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddtape.execution.scratch import materialize
from oddtape.execution.sizing import CheckpointResult, checkpoint_with_metrics
from oddtape.functions.dates import utc_day
from oddtape.functions.expressions import comma_separated, aggregate_by
from oddtape.functions.parsing import (
    get_json_double,
    get_json_bigint,
    with_parsed_payload,
)
from oddtape.operators.ordering import top_n_per_key
from oddtape.tables import BAR_FIELDS, TICKER_DAY_KEY

# JSON path to a response's bars. Results after the first are ignored.
_BARS_PATH = "$.results[0].data.historicalDataPrice"

_NEWEST_FIRST = "fetched_at DESC, response_id DESC"
# Assumed duration of a nightly fetch. It affects performance only, not the result.
_NIGHTLY_FETCH_WINDOW = "INTERVAL 12 HOURS"


def parse(responses: DataFrame) -> DataFrame:
    """Parse `payload` into an `outcome` and, if that is `ok`, the variant array `bars`."""
    outcome_expr = rf"""CASE
        WHEN payload IS NULL OR payload NOT RLIKE r'[^ \t\r\n]' THEN 'no_payload'
        WHEN document IS NULL THEN 'not_json'
        WHEN variant_get(document, '$.results[0]') IS NULL THEN 'no_results'
        WHEN variant_get(document, '{_BARS_PATH}[0]') IS NULL THEN 'no_bars'
        ELSE 'ok' END AS outcome"""
    return (
        with_parsed_payload(responses, whole_keys=("date", "volume"))
        .selectExpr("*", outcome_expr)
        .selectExpr(
            "*",
            f"IF(outcome = 'ok', variant_get(document, '{_BARS_PATH}'), NULL) AS bars",
        )
        .drop("payload", "document")
    )


def usable(responses: DataFrame) -> DataFrame:
    """Parse responses and keep those with at least one bar, regardless of HTTP status."""
    return parse(responses).filter("outcome = 'ok'").drop("outcome")


def flatten(parsed_df: DataFrame) -> DataFrame:
    """Explode `bars` into rows with a 0-based `index`; a response without bars yields one null bar."""
    return (
        parsed_df.selectExpr(
            "*", "posexplode_outer(CAST(bars AS array<variant>)) AS (place, bar)"
        )
        .selectExpr(
            "*",
            "bigint(place) AS index",
            f"{get_json_bigint('bar', 'date')} AS date",
            *(
                f"{get_json_double('bar', key)} AS {key}"
                for key in ("open", "high", "low", "close")
            ),
            f"{get_json_bigint('bar', 'volume')} AS volume",
            f"{get_json_double('bar', 'adjustedClose')} AS adjusted_close",
        )
        .drop("bars", "place", "bar")
    )


def get_latest_bars(
    responses: DataFrame, tickers: DataFrame, broadcast: bool = True
) -> DataFrame:
    """Return the bars from the latest usable response for each of `tickers`.

    With `broadcast`, responses are filtered to `tickers` before parsing. Otherwise the join runs
    after deduplicating to one response per ticker, so no payload is shuffled just to be dropped.
    """

    def filter_by_tickers(df: DataFrame) -> DataFrame:
        return df.join(tickers, "ticker", "left_semi")

    def keep_latest(df: DataFrame) -> DataFrame:
        return top_n_per_key(usable(df), ["ticker"], _NEWEST_FIRST, 1).select(
            "ticker", "bars"
        )

    return flatten(
        keep_latest(filter_by_tickers(responses))
        if broadcast
        else filter_by_tickers(keep_latest(responses))
    )


def get_latest_bars_from_log(
    responses: DataFrame, tickers: CheckpointResult
) -> DataFrame:
    """Like `get_latest_bars`, but for a log of responses accumulated over nightly fetches.

    The latest fetch is parsed first. Older responses are searched only for tickers that have no
    bars in it.
    """

    def get_bars(df: DataFrame, target_tickers: CheckpointResult) -> DataFrame:
        return get_latest_bars(
            df, target_tickers.as_join_side(), target_tickers.is_small
        )

    (window_start,) = responses.selectExpr(
        f"string(max(fetched_at) - {_NIGHTLY_FETCH_WINDOW})"
    ).first()
    is_recent = (
        F.col("fetched_at") >= F.lit(window_start).cast("timestamp_ntz")
    ).eqNullSafe(True)
    recent_bars = materialize(get_bars(responses.filter(is_recent), tickers))
    matched_tickers = tickers.as_join_side(
        recent_bars.filter("index = 0").select("ticker")
    )
    missing_tickers = checkpoint_with_metrics(
        tickers.rows.join(matched_tickers, "ticker", "left_anti")
    )
    if not missing_tickers.count:
        return recent_bars
    return recent_bars.unionByName(
        get_bars(responses.filter(~is_recent), missing_tickers)
    )


def audit_responses(responses: DataFrame) -> DataFrame:
    """Summarize each response's parse outcome, bar count, null close count and date range."""
    close_is_null = "is_variant_null(variant_get(bar, '$.close')) OR variant_get(bar, '$.close') IS NULL"
    epochs_expr = f"transform(items, bar -> {get_json_bigint('bar', 'date')})"
    return (
        parse(responses)
        .selectExpr("*", "coalesce(CAST(bars AS array<variant>), array()) AS items")
        .selectExpr(
            "*", f"transform({epochs_expr}, epoch -> {utc_day('epoch')}) AS days"
        )
        .selectExpr(
            "response_id",
            "ticker",
            "http_status",
            "outcome",
            "bigint(size(items)) AS bar_count",
            f"bigint(size(filter(items, bar -> {close_is_null}))) AS null_close_count",
            "array_min(days) AS first_date",
            "array_max(days) AS last_date",
        )
        .distinct()
    )


def diff_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the dates whose bars differ between each ticker's two latest usable responses."""
    deduplicated_df = top_n_per_key(
        usable(responses), ["response_id"], "fetched_at", 1
    ).drop("position")
    response_pairs = (
        top_n_per_key(deduplicated_df, ["ticker"], _NEWEST_FIRST, 2)
        .selectExpr(
            "ticker",
            "position",
            "bars",
            "count(1) OVER (PARTITION BY ticker) AS fetches",
        )
        .filter("fetches = 2")
    )
    daily_bars = flatten(response_pairs).selectExpr(
        "ticker",
        f"{utc_day('date')} AS date",
        "position",
        "index",
        f"struct({comma_separated(BAR_FIELDS)}) AS bar",
    )
    return (
        aggregate_by(
            daily_bars,
            TICKER_DAY_KEY,
            "max_by(bar, IF(position = 2, index, NULL)) AS old_bar",
            "max_by(bar, IF(position = 1, index, NULL)) AS new_bar",
        )
        .filter("date IS NOT NULL AND old_bar IS DISTINCT FROM new_bar")
        .selectExpr(
            *TICKER_DAY_KEY,
            """CASE WHEN old_bar IS NULL THEN 'added'
                    WHEN new_bar IS NULL THEN 'dropped'
                    ELSE 'changed' END AS change""",
            "old_bar.close AS old_close",
            "new_bar.close AS new_close",
        )
    )

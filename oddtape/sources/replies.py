"""Quote services backed by recorded responses, for replaying a nightly run offline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddtape.execution.sizing import CheckpointResult, prepare_lookup_table
from oddtape.functions.expressions import aggregate_by
from oddtape.settings import JSON_MARKET, WIDE_MARKET
from oddtape.sources.quotes import UTC_NOW_EXPR, QuoteService


def build_recorded_services(replies_df: DataFrame) -> dict[str, QuoteService]:
    """Build a quote service for each market that replays `service_replies` by period and attempt.

    Responses are matched per symbol, regardless of the other symbols in the request. A symbol with
    no recorded response returns no rows.
    """

    def get_replies(market: str, months: int, attempt: int) -> DataFrame:
        request_filter = f"period_months = {months:d} AND attempt = {attempt:d}"
        return replies_df.filter(F.col("market") == market).filter(request_filter)

    def match_tickers(df: DataFrame, tickers: CheckpointResult) -> DataFrame:
        exploded_df = df.selectExpr("*", "explode(array_distinct(symbols)) AS ticker")
        return exploded_df.join(tickers.as_join_side(), "ticker", "left_semi")

    def json_service(tickers: CheckpointResult, months: int, attempt: int) -> DataFrame:
        return match_tickers(
            get_replies(JSON_MARKET, months, attempt), tickers
        ).selectExpr(
            "reply_id AS response_id",
            "ticker",
            f"{UTC_NOW_EXPR} AS fetched_at",
            "http_status",
            "payload",
        )

    def wide_service(tickers: CheckpointResult, months: int, attempt: int) -> DataFrame:
        downloads_df = get_replies(WIDE_MARKET, months, attempt)
        matched_df = match_tickers(downloads_df.select("reply_id", "symbols"), tickers)
        requests_df = aggregate_by(
            matched_df, ["reply_id"], "sort_array(collect_list(ticker)) AS requested"
        )
        return downloads_df.join(
            prepare_lookup_table(requests_df), "reply_id"
        ).selectExpr(
            "reply_id AS download_id",
            f"{UTC_NOW_EXPR} AS fetched_at",
            "payload",
            "requested AS symbols",
        )

    return {JSON_MARKET: json_service, WIDE_MARKET: wide_service}

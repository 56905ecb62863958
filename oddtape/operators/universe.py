"""Build the configured ticker universe and reconcile it with the feed data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddtape.functions.expressions import aggregate_by
from oddtape.functions.parsing import with_parsed_payload
from oddtape.operators import json_feed, wide_feed
from oddtape.settings import JSON_MARKET, MARKETS, WIDE_MARKET


def explode_ticker_lists(ticker_lists: DataFrame) -> DataFrame:
    """Explode well-formed ticker lists into one (`list_id`, `market`, `ticker`) row per symbol.

    A list is a JSON object mapping each market to an array of symbols; other payloads are dropped.
    """
    is_well_formed = """forall(map_values(markets), symbols -> symbols IS NOT NULL
        AND forall(symbols, symbol -> schema_of_variant(symbol) IN ('STRING', 'VOID')))"""
    return (
        with_parsed_payload(ticker_lists)
        .selectExpr(
            "list_id", "try_cast(document AS map<string, array<variant>>) AS markets"
        )
        .filter(is_well_formed)
        .selectExpr("list_id", "explode(markets) AS (market, symbols)")
        .selectExpr(
            "list_id", "market", "explode(CAST(symbols AS array<string>)) AS ticker"
        )
        .filter("ticker != ''")
    )


def get_listed_tickers(ticker_lists: DataFrame, market: str) -> DataFrame:
    """Return the distinct tickers listed for `market`."""
    return (
        explode_ticker_lists(ticker_lists)
        .filter(F.col("market") == market)
        .select("ticker")
        .distinct()
    )


def build_universe(ticker_lists: DataFrame) -> DataFrame:
    """Count lists and occurrences per market and ticker, and flag tickers in multiple markets."""
    return aggregate_by(
        explode_ticker_lists(ticker_lists),
        ["market", "ticker"],
        "count(DISTINCT list_id) AS list_count",
        "count(1) AS mention_count",
    ).selectExpr("*", "count(1) OVER (PARTITION BY ticker) > 1 AS in_several_markets")


def compute_coverage(
    ticker_lists: DataFrame, responses: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Classify each listed or delivered ticker as `ok`, `missing` or `unlisted`."""
    listed_tickers = explode_ticker_lists(ticker_lists).filter(
        F.col("market").isin(*MARKETS)
    )
    json_deliveries = json_feed.usable(responses).selectExpr(
        f"'{JSON_MARKET}' AS market", "ticker", "response_id AS delivery", "fetched_at"
    )
    wide_deliveries = wide_feed.delivered_columns(downloads).selectExpr(
        f"'{WIDE_MARKET}' AS market", "ticker", "download_id AS delivery", "fetched_at"
    )
    return aggregate_by(
        listed_tickers.unionByName(
            json_deliveries.unionByName(wide_deliveries), allowMissingColumns=True
        ),
        ["market", "ticker"],
        """CASE WHEN count(list_id) = 0 THEN 'unlisted'
                WHEN count(fetched_at) = 0 THEN 'missing'
                ELSE 'ok' END AS status""",
        "count(DISTINCT delivery) AS deliveries",
        "max(fetched_at) AS last_fetched_at",
    )

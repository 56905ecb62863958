"""Fetch raw history from the quote services, distributing requests across executors.

Raw responses, including failures, are returned in the schemas of the `feed_responses` and
`panel_downloads` tables. Every action on a result resends the requests, so materialize it first.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame

from oddtape.execution.sizing import CheckpointResult
from oddtape.functions.expressions import aggregate_by
from oddtape.kernels.quote_clients import Client, send_requests
from oddtape.settings import JSON_MARKET, WIDE_MARKET

# Takes distinct tickers, a period in months and the attempt number; returns a feed's responses.
QuoteService = Callable[[CheckpointResult, int, int], DataFrame]

UTC_NOW_EXPR = "convert_timezone('UTC', localtimestamp())"
DEFAULT_CONNECTIONS = 8
SYMBOLS_PER_DOWNLOAD = 50

_RESPONSE_SCHEMA = (
    "symbols array<string>, fetched_at timestamp_ntz, http_status int, payload string"
)
_RESPONSE_ID_EXPR = "xxhash64(symbols, fetched_at)"


def build_live_services(
    json_client: Client,
    wide_client: Client,
    connections: int = DEFAULT_CONNECTIONS,
    symbols_per_download: int = SYMBOLS_PER_DOWNLOAD,
) -> dict[str, QuoteService]:
    """Build a quote service for each market, backed by that market's client."""

    def json_service(tickers: CheckpointResult, months: int, attempt: int) -> DataFrame:
        return fetch_responses(tickers.rows, json_client, months, connections)

    def wide_service(tickers: CheckpointResult, months: int, attempt: int) -> DataFrame:
        return fetch_downloads(
            tickers, wide_client, months, connections, symbols_per_download
        )

    return {JSON_MARKET: json_service, WIDE_MARKET: wide_service}


def fetch_responses(
    tickers_df: DataFrame,
    client: Client,
    months: int,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Send one JSON feed request per ticker, with concurrency limited to `connections`."""
    responses_df = _send_requests(
        tickers_df.selectExpr("array(ticker) AS symbols"), client, months, connections
    )
    return responses_df.selectExpr(
        f"{_RESPONSE_ID_EXPR} AS response_id",
        "symbols[0] AS ticker",
        "* EXCEPT (symbols)",
    )


def fetch_downloads(
    tickers: CheckpointResult,
    client: Client,
    months: int,
    connections: int = DEFAULT_CONNECTIONS,
    symbols_per_download: int = SYMBOLS_PER_DOWNLOAD,
) -> DataFrame:
    """Fetch distinct `tickers` from the wide feed, in batches of at most `symbols_per_download`."""
    # Hash into shards of about 1,000 downloads each so that row_number() runs in parallel.
    num_shards = ceil((tickers.count + 1) / (symbols_per_download * 1000))
    row_index_expr = "row_number() OVER (PARTITION BY shard ORDER BY ticker) - 1"
    batched_df = tickers.rows.selectExpr(
        "ticker", f"pmod(xxhash64(ticker), {num_shards}) AS shard"
    ).selectExpr("*", f"({row_index_expr}) DIV {symbols_per_download:d} AS download")
    requests_df = aggregate_by(
        batched_df, ["shard", "download"], "sort_array(collect_list(ticker)) AS symbols"
    )
    responses_df = _send_requests(
        requests_df.select("symbols"), client, months, connections
    )
    return responses_df.selectExpr(
        f"{_RESPONSE_ID_EXPR} AS download_id", "fetched_at", "payload", "symbols"
    )


def _send_requests(
    requests_df: DataFrame, client: Client, months: int, connections: int
) -> DataFrame:
    return requests_df.repartition(connections, "symbols").mapInPandas(
        lambda batches: send_requests(batches, client, months), _RESPONSE_SCHEMA
    )

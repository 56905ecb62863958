"""Streaming feed ingestion: the bronze and silver logs, and the delivery monitor."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from oddtape import tables
from oddtape.functions.expressions import aggregate_by
from oddtape.operators import json_feed
from oddtape.operators.conform import conform
from oddtape.sources.warehouse import Warehouse
from oddtape.streaming.runtime import append_to_log, deduplicate_stream, maintain_table


def log_responses(
    responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate and flatten JSON feed responses, and append them to the bronze log.

    The log is partitioned by outcome, so a single commit both appends the bars and quarantines
    invalid responses.
    """
    flattened_df = json_feed.flatten(
        json_feed.parse(deduplicate_stream(responses, "response_id"))
    )
    return append_to_log(flattened_df, warehouse, tables.RESPONSE_LOG, interval)


def read_logged_bars(warehouse: Warehouse) -> DataFrame:
    """Read the bars appended by `log_responses`."""
    return warehouse.read(tables.RESPONSE_LOG).filter("outcome = 'ok'").drop("outcome")


def read_rejected_responses(warehouse: Warehouse) -> DataFrame:
    """Read the responses quarantined by `log_responses`, with their ticker and rejection reason."""
    rejected_df = warehouse.read(tables.RESPONSE_LOG).filter("outcome != 'ok'")
    return rejected_df.select("response_id", "ticker", "fetched_at", "outcome")


def log_conformed_bars(
    json_bars_df: DataFrame,
    wide_bars_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Conform the bronze bars from both feeds and append them to a single silver log."""
    return append_to_log(
        conform(json_bars_df, wide_bars_df), warehouse, tables.BAR_LOG, interval
    )


def read_conformed_bars(warehouse: Warehouse) -> DataFrame:
    """Read the bars appended by `log_conformed_bars`."""
    return warehouse.read(tables.BAR_LOG)


def monitor_deliveries(
    versions: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Count total, late, null-date and null-close versions by market in hourly tumbling windows."""
    projected_df = versions.select("bar_id", "market", "fetched_at", "date", "close")
    counts_df = aggregate_by(
        deduplicate_stream(projected_df, "bar_id").selectExpr(
            "*", "window(fetched_at, '1 hour') AS hour"
        ),
        ["market", "hour"],
        "count(1) AS deliveries",
        "count_if(date < date(fetched_at)) AS overdue",
        "count_if(date IS NULL) AS undated",
        "count_if(close IS NULL) AS null_closes",
    ).selectExpr("*", "hour.start AS window_start")
    return maintain_table(
        counts_df,
        warehouse,
        tables.LIVE_DELIVERIES,
        lambda batch_df: warehouse.merge(tables.LIVE_DELIVERIES, batch_df),
        interval,
    )

"""Streaming jobs that maintain current bars, z-scores and market-day moments from bar versions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from oddtape import tables
from oddtape.errors import MismatchError
from oddtape.operators import incremental
from oddtape.operators.peers import market_day_moments
from oddtape.operators.series import with_own_features, with_returns
from oddtape.operators.versions import CLOSE_VERSION_COLUMNS, get_current_bars
from oddtape.plans import series
from oddtape.plans.silver import upsert_bars
from oddtape.settings import ROLLING_WINDOW_SIZE
from oddtape.sources.warehouse import Warehouse
from oddtape.streaming.runtime import maintain_table

# Micro-batches below this row count are always merged, regardless of table size.
BULK_ROW_THRESHOLD = 100_000


def maintain_current_bars(
    versions: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into the current bars table."""
    return maintain_table(
        versions,
        warehouse,
        tables.CURRENT_BARS,
        lambda batch_df: upsert_bars(warehouse, batch_df),
        interval,
    )


def maintain_self_zscores(
    versions: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    window: int | None = None,
    bulk_threshold: int = BULK_ROW_THRESHOLD,
) -> StreamingQuery:
    """Maintain each ticker's returns and trailing z-scores, recomputing them when late bars arrive.

    The table also records each row's source version, so it is the job's only state. The `window`
    is fixed when the table is created; passing a different one raises `MismatchError`.

    A bar affects its own row and the next `window` + 1. A batch of at least `bulk_threshold` rows
    that could affect every stored row, as in a backfill, rewrites the table in one pass. This costs
    a bounded multiple of the batch size and leaves no superseded rows to filter out on read.
    """
    warehouse.create_if_missing(
        tables.LIVE_ZSCORES, {"window": str(window or ROLLING_WINDOW_SIZE)}
    )
    stored_window = int(
        warehouse.notes(tables.LIVE_ZSCORES).get("window", ROLLING_WINDOW_SIZE)
    )
    if window not in (None, stored_window):
        raise MismatchError(
            f"the live z-scores have a window of {stored_window}, not {window}"
        )
    add_features = partial(with_own_features, window=stored_window)

    def process_batch(batch_df: DataFrame) -> None:
        stored_df = warehouse.read_by_month(tables.LIVE_ZSCORES)
        batch_size = batch_df.count()
        if batch_size >= max(
            bulk_threshold,
            warehouse.stored_rows(tables.LIVE_ZSCORES) / (stored_window + 2),
        ):
            merged_df = incremental.upsert_series(stored_df, batch_df, add_features)
            warehouse.replace(
                tables.LIVE_ZSCORES,
                merged_df,
                notes={"window": str(stored_window)},
                by_month=True,
            )
            return
        upserts = incremental.select_bars_to_upsert(stored_df, batch_df)
        changes = series.compute_changes(
            warehouse,
            tables.LIVE_ZSCORES,
            upserts,
            add_features,
            context=stored_window + 1,
        )
        if changes.count:
            warehouse.merge(tables.LIVE_ZSCORES, changes.rows)

    closes_df = versions.select(*CLOSE_VERSION_COLUMNS)
    return maintain_table(
        closes_df, warehouse, tables.LIVE_ZSCORES, process_batch, interval
    )


def store_market_day_moments(warehouse: Warehouse, versions: DataFrame) -> None:
    """Bootstrap the stream's returns and market-day moments tables from existing bar `versions`."""
    returns_df = with_returns(get_current_bars(versions.select(*CLOSE_VERSION_COLUMNS)))
    warehouse.replace(tables.LIVE_RETURNS, returns_df, by_month=True)
    warehouse.replace(
        tables.LIVE_MOMENTS, market_day_moments(warehouse.read(tables.LIVE_RETURNS))
    )


def maintain_market_day_moments(
    versions: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain market-day moments, re-aggregating only the days affected by each micro-batch.

    Moments are written before returns, so a replayed batch detects the same affected days.
    """

    def process_batch(batch_df: DataFrame) -> None:
        stored_df = warehouse.read_by_month(tables.LIVE_RETURNS)
        upserts = incremental.select_bars_to_upsert(stored_df, batch_df)
        changes = series.compute_changes(
            warehouse, tables.LIVE_RETURNS, upserts, with_returns, context=1
        )
        if changes.count:
            moments_df = incremental.compute_moment_changes(stored_df, changes)
            warehouse.merge(
                tables.LIVE_MOMENTS, moments_df, remove_when="bar_count IS NULL"
            )
            warehouse.merge(tables.LIVE_RETURNS, changes.rows)

    warehouse.create_if_missing(tables.LIVE_RETURNS)
    closes_df = versions.select(*CLOSE_VERSION_COLUMNS)
    return maintain_table(
        closes_df, warehouse, tables.LIVE_MOMENTS, process_batch, interval
    )

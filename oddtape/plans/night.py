"""The end-to-end nightly pipeline, from fetching quotes to scoring, and its per-ticker report."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from oddtape import tables
from oddtape.functions.expressions import aggregate_by
from oddtape.operators.detection import IS_FLAGGED
from oddtape.plans.fetch import fetch_feed
from oddtape.plans.refresh import (
    MAX_RETRIES,
    RETRY_DELAY_SECONDS,
    Stage,
    build_transform_stages,
)
from oddtape.settings import (
    DEFAULT_FOREST_SETTINGS,
    JSON_MARKET,
    WIDE_MARKET,
    ROLLING_WINDOW_SIZE,
    ForestSettings,
)
from oddtape.sources.quotes import QuoteService
from oddtape.sources.store import Store
from oddtape.sources.warehouse import Warehouse
from oddtape.tables import Table


def build_fetch_and_refresh_stages(
    store: Store,
    landing: Warehouse,
    read_lists: Callable[[], DataFrame],
    services: Mapping[str, QuoteService],
    retries: int = MAX_RETRIES,
    retry_delay: float = RETRY_DELAY_SECONDS,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    window: int = ROLLING_WINDOW_SIZE,
) -> list[Stage]:
    """Build two stages that fetch into `landing` and five that transform only those responses.

    Each fetch stage retries its failed tickers internally and overwrites any earlier responses.
    Retrying or resuming a downstream stage does not trigger another fetch.
    """

    def build_fetch_stage(
        name: str, market: str, responses_table: Table, outcomes_table: Table
    ) -> Stage:
        def run() -> None:
            result = fetch_feed(
                read_lists(), market, services[market], retries, retry_delay
            )
            landing.replace(outcomes_table, result.outcomes)
            landing.replace(responses_table, result.answers)
            result.require_bars()

        return Stage(name, 0, outcomes_table, run, is_retried=False)

    read_responses = partial(landing.read, tables.RAW_RESPONSES)
    read_downloads = partial(landing.read, tables.RAW_DOWNLOADS)
    transform_stages = build_transform_stages(
        store, read_lists, read_responses, read_downloads, settings, window
    )
    return [
        build_fetch_stage(
            "fetch_json", JSON_MARKET, tables.RAW_RESPONSES, tables.JSON_OUTCOMES
        ),
        build_fetch_stage(
            "fetch_wide", WIDE_MARKET, tables.RAW_DOWNLOADS, tables.WIDE_OUTCOMES
        ),
        *(replace(stage, level=stage.level + 1) for stage in transform_stages),
    ]


def build_ticker_report(store: Store, landing: Warehouse) -> DataFrame:
    """Report each listed ticker's fetch attempts, row counts, anomaly count and latest close."""
    key_columns = ("market", "ticker")
    dfs = [
        landing.read(tables.JSON_OUTCOMES),
        landing.read(tables.WIDE_OUTCOMES),
        store.read(tables.BARS).selectExpr(*key_columns, "true AS is_bar"),
        store.read(tables.STOCK_FEATURES).select(*key_columns, "date", "today_close"),
        store.read(tables.SCORES).select(*key_columns, "anomaly_flag"),
    ]
    return aggregate_by(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs),
        key_columns,
        "max(attempts) AS attempts",
        "bool_or(fetched) AS fetched",
        "count(is_bar) AS bar_count",
        "count(date) AS feature_rows",
        "count(anomaly_flag) AS scored_rows",
        f"count_if({IS_FLAGGED}) AS anomalies",
        "max(date) AS last_date",
        "max_by(today_close, date) AS last_close",
    )

"""The nightly refresh: rebuild all five tables from the raw feeds, and resume after a failure."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from time import sleep

from pyspark.sql import DataFrame, SparkSession

from oddtape import tables
from oddtape.execution.files import Folder
from oddtape.execution.parallel import run_in_parallel
from oddtape.plans import bronze, gold, silver
from oddtape.settings import (
    DEFAULT_FOREST_SETTINGS,
    ROLLING_WINDOW_SIZE,
    ForestSettings,
)
from oddtape.sources.inputs import read_input, read_ticker_lists
from oddtape.sources.store import Store
from oddtape.tables import Table

_log = logging.getLogger(__name__)

MAX_RETRIES = 2
RETRY_DELAY_SECONDS = 300.0


@dataclass(frozen=True)
class Stage:
    """A job that overwrites `table`. It starts once all stages of lower `level` have finished."""

    name: str
    level: int
    table: Table
    run: Callable[[], None]
    is_retried: bool = True


class Journal:
    """Tracks one nightly refresh with empty marker files named `<stage>.<run>.<attempt>.<event>`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._folder = Folder(spark, location)

    def begin_run(self) -> int:
        """Record a start or restart of the refresh and return its 1-based run number."""
        run_number = len(self._folder.glob("run-*")) + 1
        self._folder.touch(f"run-{run_number}")
        return run_number

    def note(self, stage: Stage, run_number: int, attempt: int, event: str) -> None:
        self._folder.touch(f"{stage.name}.{run_number}.{attempt}.{event}")

    def attempts(self, stage: Stage) -> int:
        return len(self._folder.glob(f"{stage.name}.*.started"))

    def finished_in_run(self, stage: Stage) -> int | None:
        markers = self._folder.glob(f"{stage.name}.*.finished")
        return int(markers[0].split(".")[1]) if markers else None


def build_nightly_stages(
    store: Store,
    source: str,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    window: int = ROLLING_WINDOW_SIZE,
    ticker_files: str | None = None,
) -> list[Stage]:
    """Build the five stages. Each attempt rereads `source`, so retries see late-arriving files."""
    return build_transform_stages(
        store,
        partial(read_ticker_lists, store.spark, source, ticker_files),
        partial(read_input, store.spark, source, tables.FEED_RESPONSES),
        partial(read_input, store.spark, source, tables.PANEL_DOWNLOADS),
        settings,
        window,
    )


def build_transform_stages(
    store: Store,
    read_lists: Callable[[], DataFrame],
    read_responses: Callable[[], DataFrame],
    read_downloads: Callable[[], DataFrame],
    settings: ForestSettings,
    window: int,
) -> list[Stage]:
    """Build the stages that transform ticker lists and feed responses into anomaly scores."""

    def load_json_feed() -> None:
        bronze.ingest_json_feed(store, read_lists(), read_responses())

    def load_wide_feed() -> None:
        bronze.ingest_wide_feed(store, read_lists(), read_downloads())

    build_features = partial(gold.features_from_silver, store, window=window)
    return [
        Stage("bronze_json", 0, tables.JSON_BARS, load_json_feed),
        Stage("bronze_wide", 0, tables.WIDE_BARS, load_wide_feed),
        Stage("silver", 1, tables.BARS, partial(silver.conform_stored_feeds, store)),
        Stage("features", 2, tables.STOCK_FEATURES, build_features),
        Stage(
            "scores",
            3,
            tables.SCORES,
            partial(gold.detect_anomalies, store, settings, window),
        ),
    ]


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    journal: Journal,
    retries: int = MAX_RETRIES,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> None:
    """Run the stages that are not marked as finished in the journal.

    A retryable stage is retried up to `retries` times, `retry_delay` seconds apart. If it still
    fails, its error is raised and no downstream stage starts.
    """
    if retries < 0:
        raise ValueError("retries cannot be negative")
    run_number = journal.begin_run()

    def run_with_retries(stage: Stage) -> None:
        for attempt in range(1, retries + 2):
            journal.note(stage, run_number, attempt, "started")
            try:
                stage.run()
            except Exception as error:
                if attempt > retries or not stage.is_retried:
                    raise
                _log.warning(
                    "%s failed (%s); retrying in %g s", stage.name, error, retry_delay
                )
                sleep(retry_delay)
            else:
                journal.note(stage, run_number, attempt, "finished")
                _log.info("%s finished", stage.name)
                return

    pending = [stage for stage in stages if journal.finished_in_run(stage) is None]
    for level in sorted({stage.level for stage in pending}):
        ready = [stage for stage in pending if stage.level == level]
        run_in_parallel(spark, *(partial(run_with_retries, stage) for stage in ready))


def build_stage_report(
    store: Store, stages: Sequence[Stage], journal: Journal
) -> DataFrame:
    """Report each stage's successful run number, attempt count and table size after a refresh."""
    return reduce(
        DataFrame.unionByName,
        (
            store.read(stage.table).selectExpr(
                f"'{stage.name}' AS stage",
                f"int({journal.finished_in_run(stage) or 'NULL'}) AS finished_in_run",
                f"{journal.attempts(stage)} AS attempts",
                "count(1) AS row_count",
                "count(DISTINCT ticker) AS ticker_count",
            )
            for stage in stages
        ),
    )

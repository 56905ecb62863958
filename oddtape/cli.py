"""Command-line interface with one subcommand per job."""

import logging
import os
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from oddtape import tables
from oddtape.errors import PipelineError
from oddtape.execution.scratch import scratch_path
from oddtape.kernels.quote_clients import Client, PanelClient, UrlClient
from oddtape.operators.conform import LATEST_FEED_TIME
from oddtape.operators.report import ReportFilter
from oddtape.plans import bronze, dashboard, fetch, gold, night, refresh, silver
from oddtape.session import build_session
from oddtape.settings import (
    DEFAULT_FOREST_SETTINGS,
    ROLLING_WINDOW_SIZE,
    ForestSettings,
)
from oddtape.sources import quotes
from oddtape.sources.database import Database, get_session_jdbc_options
from oddtape.sources.inputs import (
    get_input_path,
    read_bronze,
    read_input,
    read_ticker_lists,
    read_versions,
)
from oddtape.sources.store import Store
from oddtape.sources.warehouse import Warehouse
from oddtape.streaming import alerts, bars, feeds
from oddtape.streaming.landing import read_landing_stream

_log = logging.getLogger(__name__)

# The environment variable that holds the database password, to keep it off the command line.
PASSWORD_VARIABLE = "ODDTAPE_JDBC_PASSWORD"

# Maps each streaming job name to its start function, followed by its input tables.
_STREAMING_JOBS = {
    "responses": (feeds.log_responses, tables.FEED_RESPONSES),
    "conform": (
        feeds.log_conformed_bars,
        tables.SOURCE_JSON_BARS,
        tables.SOURCE_WIDE_BARS,
    ),
    "monitor": (feeds.monitor_deliveries, tables.STOCK_BARS),
    "bars": (bars.maintain_current_bars, tables.STOCK_BARS),
    "zscores": (bars.maintain_self_zscores, tables.STOCK_BARS),
    "moments": (bars.maintain_market_day_moments, tables.BAR_UPDATES),
    "alerts": (alerts.maintain_alerts, tables.BAR_UPDATES),
}

# Shared argument definitions. Commands list them by name; a `!` suffix makes an option required.
_ARGUMENTS = {
    "--source": dict(help="folder that holds the input tables as <name>.parquet"),
    "--store": dict(help="warehouse folder, or a jdbc: URL"),
    "--warehouse": dict(help="warehouse folder"),
    "--ticker-files": dict(
        help="JSON files of symbols per market, in place of ticker_lists"
    ),
    "--json-url": dict(help="URL of the JSON feed, with {symbols} and {months}"),
    "--token-variable": dict(
        help="executor environment variable with the JSON feed's token"
    ),
    "--wide-client": dict(
        help="URL of the wide feed, or a download function as module:name"
    ),
    "--connections": dict(
        type=int, default=quotes.DEFAULT_CONNECTIONS, help="parallel requests per feed"
    ),
    "--time-zone": dict(
        default="UTC", help="zone in which the JSON feed's epochs are dated"
    ),
    "--window": dict(
        type=int,
        help=f"preceding rows a return is compared with (default: as stored, or {ROLLING_WINDOW_SIZE})",
    ),
    "--seed": dict(
        type=int, default=DEFAULT_FOREST_SETTINGS.seed, help="seed of the forests"
    ),
    "--contamination-pct": dict(
        type=float,
        default=DEFAULT_FOREST_SETTINGS.contamination_pct,
        help="percent of rows to flag",
    ),
    "--market": dict(help="market to show (default: the first by name)"),
    "--tickers": dict(nargs="*", help="tickers to show (default: all)"),
    "--start": dict(type=date.fromisoformat, help="first date to show"),
    "--end": dict(type=date.fromisoformat, help="last date to show"),
    "--as-of": dict(type=date.fromisoformat, help="last day of the look-back period"),
    "--night": dict(help="name of this refresh; give the same name again to resume it"),
    "--journal": dict(
        help="folder for the record of finished stages (default: in the warehouse)"
    ),
    "--retries": dict(
        type=int, default=refresh.MAX_RETRIES, help="retries of a failed stage"
    ),
    "--retry-delay": dict(
        type=float, default=refresh.RETRY_DELAY_SECONDS, help="seconds to wait"
    ),
    "--interval": dict(
        help='keep running and look for files this often, e.g. "1 minute"'
    ),
    "--files-per-batch": dict(type=int, help="most input files in one batch"),
    "--output": dict(
        help="new folder for the result as Parquet (default: show the first rows)"
    ),
    "text": dict(
        help="a query that names tables as layer.name, e.g. gold.stock_features"
    ),
    "job": dict(choices=list(_STREAMING_JOBS)),
    "name": dict(
        help="module and function in oddtape.queries, e.g. features.unusual_moves"
    ),
}
_MODEL_ARGS = ("--window", "--seed", "--contamination-pct")
_SERVICE_ARGS = ("--json-url!", "--wide-client!", "--token-variable", "--connections")
_RETRY_ARGS = ("--retries", "--retry-delay")
_RESUMABLE_JOB_ARGS = (
    "--source!",
    "--store!",
    "--ticker-files",
    "--night",
    "--journal",
    *_RETRY_ARGS,
    *_MODEL_ARGS,
)
_STREAMS_WITH_WINDOW = ("zscores", "alerts")

Command = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_command("fetch", "--source!", "--ticker-files", *_SERVICE_ARGS, *_RETRY_ARGS)
def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Fetch the listed tickers from both quote services and append the responses to --source."""
    fetch.fetch_history(
        _load_ticker_lists(spark, args),
        args.source,
        *_build_clients(args),
        args.connections,
        retries=args.retries,
        retry_delay=args.retry_delay,
    )


@_command("ingest-json", "--source!", "--store!", "--ticker-files")
def _ingest_json(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the JSON feed's bronze table."""
    responses = read_input(spark, args.source, tables.FEED_RESPONSES)
    bronze.ingest_json_feed(
        _open_store(spark, args), _load_ticker_lists(spark, args), responses
    )


@_command("ingest-wide", "--source!", "--store!", "--ticker-files")
def _ingest_wide(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the wide feed's bronze table."""
    downloads = read_input(spark, args.source, tables.PANEL_DOWNLOADS)
    bronze.ingest_wide_feed(
        _open_store(spark, args), _load_ticker_lists(spark, args), downloads
    )


@_command("conform", "--store!", "--source", "--time-zone")
def _conform(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the silver table from the stored bronze tables, or from those in --source."""
    if args.source:
        silver.conform_feeds(
            _open_store(spark, args), *read_bronze(spark, args.source), args.time_zone
        )
    else:
        silver.conform_stored_feeds(_open_store(spark, args), args.time_zone)


@_command("features", "--store!", "--source", "--window")
def _build_features(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the feature table from the silver table, or from stock_bars in --source."""
    store = _open_store(spark, args)
    window = _get_window_or_default(args)
    if args.source:
        gold.store_bars_and_features(store, read_versions(spark, args.source), window)
    else:
        gold.features_from_silver(store, window=window)


@_command("detect", "--store!", *_MODEL_ARGS)
def _detect(spark: SparkSession, args: Namespace) -> None:
    """Fit a forest per market on the stored features, and overwrite the models and scores."""
    gold.detect_anomalies(
        _open_store(spark, args), _build_forest_settings(args), args.window
    )


@_command("report", "--store!", "--market", "--tickers", "--start", "--end")
def _report(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard views, and show the summary counts and top anomalies."""
    store = _open_store(spark, args)
    dashboard.publish_report(
        store, ReportFilter(args.market, args.tickers, args.start, args.end)
    )
    store.read(tables.REPORT_SUMMARY).show()
    store.read(tables.REPORT_RANKING).orderBy("position").show()


@_command("refresh", *_RESUMABLE_JOB_ARGS)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild bronze, silver, features and scores from the raw feeds."""
    journal = refresh.Journal(spark, _get_journal_dir(spark, args))
    stages = refresh.build_nightly_stages(
        _open_store(spark, args),
        args.source,
        _build_forest_settings(args),
        _get_window_or_default(args),
        args.ticker_files,
    )
    refresh.run_stages(spark, stages, journal, args.retries, args.retry_delay)


@_command("night", *_SERVICE_ARGS, *_RESUMABLE_JOB_ARGS, "--output")
def _run_nightly(spark: SparkSession, args: Namespace) -> None:
    """Fetch both feeds, rebuild every table from the responses, and report on each ticker."""
    store = _open_store(spark, args)
    journal_dir = _get_journal_dir(spark, args)
    landing = Warehouse(spark, journal_dir)
    retry_args = (args.retries, args.retry_delay)
    services = quotes.build_live_services(*_build_clients(args), args.connections)
    load_tickers = partial(_load_ticker_lists, spark, args)
    stages = night.build_fetch_and_refresh_stages(
        store,
        landing,
        load_tickers,
        services,
        *retry_args,
        _build_forest_settings(args),
        _get_window_or_default(args),
    )
    refresh.run_stages(spark, stages, refresh.Journal(spark, journal_dir), *retry_args)
    _write_or_show(night.build_ticker_report(store, landing), args)


@_command("rebuild", "--store!", "--source", "--time-zone", "--window")
def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the silver and feature tables from bronze without refetching."""
    _conform(spark, args)
    gold.features_from_silver(
        _open_store(spark, args), LATEST_FEED_TIME, _get_window_or_default(args)
    )


@_command("validate", "--source!", "--store!")
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate stock_bars and split the rows into accepted and quarantine tables."""
    silver.validate_bars(_open_store(spark, args), read_versions(spark, args.source))


@_command("history", "--source!", "--store!")
def _build_history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the bar revision history table."""
    silver.store_history(_open_store(spark, args), read_versions(spark, args.source))


@_command("load-bars", "--source!", "--store!")
def _load_bars(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the current bars with the latest versions in stock_bars."""
    silver.store_current_bars(
        _open_store(spark, args), read_versions(spark, args.source)
    )


@_command("load-moments", "--source!", "--warehouse!")
def _load_moments(spark: SparkSession, args: Namespace) -> None:
    """Store the returns and market-day totals of stock_bars to bootstrap `stream moments`."""
    warehouse = Warehouse(spark, args.warehouse)
    bars.store_market_day_moments(warehouse, read_versions(spark, args.source))


@_command("upsert", "--source!", "--warehouse!")
def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert bar_updates into the current bars without updating the features."""
    updates = read_versions(spark, args.source, tables.BAR_UPDATES)
    silver.upsert_bars(Warehouse(spark, args.warehouse), updates)


@_command("update-features", "--source!", "--warehouse!", "--window")
def _update_features(spark: SparkSession, args: Namespace) -> None:
    """Upsert bar_updates into the current bars and recompute the affected features."""
    updates = read_versions(spark, args.source, tables.BAR_UPDATES)
    gold.update_features(Warehouse(spark, args.warehouse), updates, args.window)


@_command("score-new", "--warehouse!", "--window")
def _score_new(spark: SparkSession, args: Namespace) -> None:
    """Apply the saved models to feature rows that have not been scored yet."""
    gold.score_new_rows(Warehouse(spark, args.warehouse), args.window)


@_command("retain", "--store!", "--as-of!")
def _apply_retention(spark: SparkSession, args: Namespace) -> None:
    """Drop current bars that fall outside their market's look-back period."""
    silver.apply_retention(_open_store(spark, args), args.as_of)


@_command(
    "stream",
    "job",
    "--source!",
    "--warehouse!",
    "--interval",
    "--files-per-batch",
    "--window",
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on files arriving in the source directory's tables."""
    start_query, *input_tables = _STREAMING_JOBS[args.job]
    streams = [
        read_landing_stream(
            spark, get_input_path(args.source, table), table, args.files_per_batch
        )
        for table in input_tables
    ]
    options = {"window": args.window} if args.job in _STREAMS_WITH_WINDOW else {}
    start_query(
        *streams, Warehouse(spark, args.warehouse), args.interval, **options
    ).awaitTermination()


@_command("query", "name", "--source!", "--output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    _write_or_show(
        pkgutil.resolve_name(f"oddtape.queries.{args.name}")(spark, args.source), args
    )


@_command("sql", "text", "--warehouse!", "--output")
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a read-only SQL query against the warehouse's current tables."""
    _write_or_show(Warehouse(spark, args.warehouse).query(args.text), args)


@_command("obsolete", "--warehouse!")
def _list_obsolete_versions(spark: SparkSession, args: Namespace) -> None:
    """Print the paths of superseded table versions, which can be deleted once no job reads them."""
    for path in Warehouse(spark, args.warehouse).obsolete():
        print(path)


def _open_store(spark: SparkSession, args: Namespace) -> Store:
    if not args.store.startswith("jdbc:"):
        return Warehouse(spark, args.store)
    options = {**get_session_jdbc_options(spark), "url": args.store}
    if PASSWORD_VARIABLE in os.environ:
        options["password"] = os.environ[PASSWORD_VARIABLE]
    return Database(spark, options)


def _get_journal_dir(spark: SparkSession, args: Namespace) -> str:
    """Return the run's journal directory, which must outlive this process for a resumable run."""
    if args.journal or not args.store.startswith("jdbc:"):
        return f"{args.journal or f'{args.store}/journal'}/{args.night or uuid4()}"
    if args.night:
        raise PipelineError(
            "with a database as the store, --night needs a --journal folder"
        )
    return scratch_path(spark, "journal")


def _build_clients(args: Namespace) -> tuple[Client, Client]:
    json_client = UrlClient(args.json_url, args.token_variable)
    if "://" in args.wide_client:
        return json_client, UrlClient(args.wide_client)
    return json_client, PanelClient(pkgutil.resolve_name(args.wide_client))


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _get_window_or_default(args: Namespace) -> int:
    return ROLLING_WINDOW_SIZE if args.window is None else args.window


def _load_ticker_lists(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_ticker_lists(spark, args.source, args.ticker_files)


def _build_forest_settings(args: Namespace) -> ForestSettings:
    return ForestSettings(seed=args.seed, contamination_pct=args.contamination_pct)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="oddtape", description="Find unusual moves in daily stock prices."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            flag = argument.rstrip("!")
            required = {"required": True} if argument.endswith("!") else {}
            subparser.add_argument(flag, **_ARGUMENTS[flag], **required)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a `PipelineError`."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("oddtape").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except PipelineError as error:
        _log.error("%s", error)
        return 1
    return 0

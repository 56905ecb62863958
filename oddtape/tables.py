"""Definitions and schemas for every table that the jobs read or write."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table's name, Spark DDL schema, unique key and storage layout.

    `is_log` marks an append-only table written by a streaming query.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    is_log: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(",")]


TICKER_DAY_KEY = ("ticker", "date")
MARKET_DAY_KEY = ("market", "date")
BAR_FIELDS = ("open", "high", "low", "close", "volume")

_SOURCE_BAR_DDL = "open_price double, high_price double, low_price double, close_price double, volume bigint"
_BAR_DDL = "open double, high double, low double, close double, volume bigint"
_TICKER_DAY_DDL = "market string, ticker string, date date"
_VERSION_DDL = "bar_id bigint, fetched_at timestamp_ntz"
_FEATURES_DDL = (
    "daily_variation_pct double, self_zscore double, daily_market_zscore double"
)
_SCORE_DDL = (
    f"{_TICKER_DAY_DDL}, {_FEATURES_DDL}, anomaly_flag bigint, anomaly_score double"
)

# Inputs: each is a Parquet file or directory named `<name>.parquet` in a source directory.

TICKER_LISTS = Table("ticker_lists", "list_id bigint, payload string")
FEED_RESPONSES = Table(
    "feed_responses",
    "response_id bigint, ticker string, fetched_at timestamp_ntz, http_status int, payload string",
)
PANEL_DOWNLOADS = Table(
    "panel_downloads", "download_id bigint, fetched_at timestamp_ntz, payload string"
)
SERVICE_REPLIES = Table(
    "service_replies",
    "reply_id bigint, market string, symbols array<string>, period_months int, attempt int,"
    " http_status int, payload string",
)
FETCH_OUTCOMES = Table(
    "fetch_outcomes",
    "market string, ticker string, attempts int, fetched boolean, asked_at timestamp_ntz",
)
SOURCE_JSON_BARS = Table(
    "bronze_json_bars",
    f"row_index bigint, bar_epoch bigint, {_SOURCE_BAR_DDL}, adjusted_close double, ticker string",
)
SOURCE_WIDE_BARS = Table(
    "bronze_wide_bars",
    f"row_index bigint, bar_time timestamp_ntz, {_SOURCE_BAR_DDL}, adjusted_close double,"
    " ticker string",
)
STOCK_BARS = Table(
    "stock_bars",
    f"market string, ticker string, bar_date date, {_SOURCE_BAR_DDL}, {_VERSION_DDL}",
)
BAR_UPDATES = Table("bar_updates", STOCK_BARS.schema)

# Raw: quote service responses from one nightly run, and the fetch outcome per listed ticker.

RAW_RESPONSES = Table("raw.json_responses", FEED_RESPONSES.schema)
RAW_DOWNLOADS = Table(
    "raw.wide_downloads", f"{PANEL_DOWNLOADS.schema}, symbols array<string>"
)
JSON_OUTCOMES = Table("raw.json_outcomes", FETCH_OUTCOMES.schema)
WIDE_OUTCOMES = Table("raw.wide_outcomes", FETCH_OUTCOMES.schema)

# Bronze: feed data as delivered, one row per bar.

JSON_BARS = Table(
    "bronze.json_bars",
    f"ticker string, index bigint, date bigint, {_BAR_DDL}, adjusted_close double",
)
WIDE_BARS = Table(
    "bronze.wide_bars",
    f"index bigint, date timestamp_ntz, ticker string, {_BAR_DDL}, adjusted_close double",
)
MISSING_JSON_TICKERS = Table("bronze.missing_json_tickers", "ticker string")
MISSING_WIDE_TICKERS = Table("bronze.missing_wide_tickers", "ticker string")
RESPONSE_LOG = Table(
    "bronze.response_log",
    "response_id bigint, index bigint, ticker string, fetched_at timestamp_ntz, date bigint,"
    f" {_BAR_DDL}, adjusted_close double, outcome string",
    partition_by=("outcome",),
    is_log=True,
)

# Silver: bars from both markets, normalized to a common schema.

BARS = Table(
    "silver.bars",
    f"date date, {_BAR_DDL}, ticker string, market string, feed_time timestamp_ntz, feed_index bigint",
)
BAR_LOG = Table(
    "silver.bar_log",
    f"date date, {_BAR_DDL}, ticker string, market string",
    is_log=True,
)
CURRENT_BARS = Table(
    "silver.all_stocks",
    f"{_TICKER_DAY_DDL}, {_BAR_DDL}, {_VERSION_DDL}",
    TICKER_DAY_KEY,
    sort_by=("date",),
)
CHECKED_BARS = Table(
    "silver.checked_bars",
    f"{CURRENT_BARS.schema}, status string",
    partition_by=("status",),
)
BAR_HISTORY = Table(
    "silver.bar_history",
    f"ticker string, date date, revision bigint, bar_id bigint, {_BAR_DDL},"
    " valid_from timestamp_ntz, valid_to timestamp_ntz",
)

# Gold: features, models and scores.

STOCK_FEATURES = Table(
    "gold.stock_features",
    f"{_TICKER_DAY_DDL}, today_close double, daily_variation_pct double, self_zscore double,"
    " rolling_observation bigint, daily_market_zscore double",
    TICKER_DAY_KEY,
    sort_by=("date",),
)
SCORES = Table(
    "gold.isolation_forest", _SCORE_DDL, TICKER_DAY_KEY, partition_by=("market",)
)
MODELS = Table(
    "gold.models",
    "market string, tree int, node int, depth int, row_count bigint, feature string,"
    " threshold double, training_rows bigint, score_offset double",
)
DAILY_SKETCHES = Table(
    "gold.daily_ticker_sketches",
    "market string, date date, scored_rows bigint, scored_sketch binary, unusual_sketch binary",
)

# Live: results maintained by streaming queries.

LIVE_RETURNS = Table(
    "live.returns",
    f"{_TICKER_DAY_DDL}, {_VERSION_DDL}, today_close double, daily_variation_pct double",
    TICKER_DAY_KEY,
    sort_by=("date",),
)
LIVE_ZSCORES = Table(
    "live.self_zscores",
    f"{LIVE_RETURNS.schema}, rolling_observation bigint, self_zscore double",
    TICKER_DAY_KEY,
    sort_by=("date",),
)
LIVE_MOMENTS = Table(
    "live.market_day_moments",
    "market string, date date, bar_count bigint, return_count bigint, return_sum double,"
    " return_sum_squares double",
    MARKET_DAY_KEY,
)
LIVE_DELIVERIES = Table(
    "live.hourly_deliveries",
    "market string, window_start timestamp_ntz, deliveries bigint, overdue bigint,"
    " undated bigint, null_closes bigint",
    ("market", "window_start"),
)
LIVE_SCORES = Table("live.anomaly_scores", _SCORE_DDL, TICKER_DAY_KEY)
LIVE_ALERTS = Table("live.alerts", _SCORE_DDL, TICKER_DAY_KEY)

# Report: one table per dashboard view.

REPORT_SUMMARY = Table(
    "report.summary",
    "total_anomalies bigint, brasil_anomalies bigint, eua_anomalies bigint, brasil_rows bigint,"
    " eua_rows bigint",
)
REPORT_OPTIONS = Table(
    "report.filter_options",
    "market string, ticker string, market_position int, ticker_position bigint, date_min date,"
    " date_max date",
)
REPORT_SERIES = Table(
    "report.price_series", f"{_TICKER_DAY_DDL}, point bigint, today_close double"
)
REPORT_MARKERS = Table("report.markers", f"{_TICKER_DAY_DDL}, today_close double")
REPORT_RANKING = Table(
    "report.ranked_anomalies",
    f"market string, position bigint, ticker string, date date, today_close double, {_FEATURES_DDL},"
    " anomaly_score double",
)


# Lookup of all tables above that have a layer-qualified name (`<layer>.<table>`).
TABLES_BY_NAME = {
    table.name: table
    for table in list(globals().values())
    if isinstance(table, Table) and "." in table.name
}


def get_calendar_table(series: Table) -> Table:
    """Return a ticker-day table's calendar: a bitmask of days with rows, per ticker and month."""
    schema = "ticker string, month int, days bigint"
    return Table(f"{series.name}_calendar", schema, ("ticker", "month"))

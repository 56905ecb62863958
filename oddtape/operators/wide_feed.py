"""Parse the wide feed: CSV files with one line per day and one `Field_TICKER` column per value.

The schema varies by file, so each header is first parsed into *layouts*: the column positions of
each ticker's fields. Files are selected using this small metadata, and each line is then unpivoted
into bars in the task that reads it. Cell values are never shuffled.
"""

from pyspark.sql import DataFrame

from oddtape.execution.sizing import checkpoint_with_metrics
from oddtape.functions.dates import iso_day
from oddtape.functions.expressions import comma_separated, evaluate_once, aggregate_by
from oddtape.functions.parsing import number, whole_number
from oddtape.operators.ordering import keep_last_per_key

# Maps each bar column to its lowercase source field in the header.
_FIELDS = {
    "open": "open",
    "high": "high",
    "low": "low",
    "close": "close",
    "volume": "volume",
    "adjusted_close": "adj close",
}

_LINES = r"split(coalesce(payload, ''), r'\r?\n')"
_HEADER = r"split(regexp_extract(coalesce(payload, ''), r'\A([^\n]*?)(\r?\n|\z)'), ',')"
_FIRST_CELLS = r"split(regexp_extract(payload, r'\A[^\n]*+\n([^\n]*?)(\r?\n|\z)'), ',')"
_DATA_LINES = f"filter({_LINES}, (line, place) -> place > 0 AND line != '')"


def _is_valid_line(cells_expr: str) -> str:
    """Return a SQL predicate: the line has as many cells as the header and starts with a valid date."""
    return f"(size({cells_expr}) = width AND {iso_day(f'{cells_expr}[0]')} IS NOT NULL)"


def _with_column_count(downloads: DataFrame) -> DataFrame:
    return downloads.selectExpr("*", f"{evaluate_once(f'size({_HEADER})')} AS width")


def _parse_header_columns(downloads: DataFrame) -> DataFrame:
    """Explode each header into one row per `Field_TICKER` column.

    If `downloads` has a `symbols` column, keep only the tickers requested for each file.
    """
    explode_expr = f"posexplode({_HEADER}) AS (place, title)"
    ticker_expr = "substr(title, instr(title, '_') + 1)"
    is_requested = (
        f"array_contains(symbols, {ticker_expr})"
        if "symbols" in downloads.columns
        else "true"
    )
    return (
        downloads.selectExpr("*", explode_expr)
        .filter(f"place > 0 AND contains(title, '_') AND {is_requested}")
        .selectExpr(
            "download_id",
            "fetched_at",
            "place",
            "lower(substring_index(title, '_', 1)) AS field",
            f"{ticker_expr} AS ticker",
        )
    )


def delivered_columns(downloads: DataFrame) -> DataFrame:
    """Return the header columns of files that have at least one valid data line.

    The first data line is usually valid, so the check short-circuits without splitting most files.
    """
    has_valid_line = (
        f"""exists({_DATA_LINES}, line -> {_is_valid_line("split(line, ',')")})"""
    )
    return _parse_header_columns(
        _with_column_count(downloads).filter(
            f"{_is_valid_line(_FIRST_CELLS)} OR {has_valid_line}"
        )
    )


def _get_field_positions(header_columns: DataFrame) -> DataFrame:
    """Return each field's position per file and ticker, using the first of any duplicate columns."""
    known_fields = comma_separated(f"'{field}'" for field in _FIELDS.values())
    return aggregate_by(
        header_columns,
        ["ticker", "download_id", "fetched_at"],
        *(
            f"min(IF(field = '{field}', place, NULL)) AS {name}"
            for name, field in _FIELDS.items()
        ),
        f"count_if(field NOT IN ({known_fields})) AS unknown_columns",
    )


def latest_bars(downloads: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return one bar per valid line of the latest usable file for each ticker in `tickers`.

    `index` records the line order. Days on which all values are empty are kept.
    """
    latest_layouts = keep_last_per_key(
        _get_field_positions(delivered_columns(downloads)),
        ["ticker"],
        ["fetched_at", "download_id"],
    )
    selected_layouts = checkpoint_with_metrics(
        latest_layouts.join(tickers, "ticker", "left_semi")
    )
    layouts_by_file = aggregate_by(
        selected_layouts.rows,
        ["download_id"],
        f"collect_list(struct(ticker, {comma_separated(_FIELDS)})) AS layouts",
    )
    field_exprs = comma_separated(
        f"get(cells, layout.{name}) AS {name}" for name in _FIELDS
    )
    return (
        _with_column_count(
            downloads.join(
                selected_layouts.as_join_side(layouts_by_file), "download_id"
            )
        )
        .selectExpr("layouts", "width", f"posexplode({_DATA_LINES}) AS (place, line)")
        .selectExpr(
            "layouts", "width", "place", evaluate_once("split(line, ',')") + " AS cells"
        )
        .filter(_is_valid_line("cells"))
        .selectExpr(
            "layouts", "place", "cells", "try_cast(cells[0] AS timestamp_ntz) AS date"
        )
        .selectExpr(
            "place",
            "date",
            f"inline(transform(layouts, layout -> struct(layout.ticker AS ticker, {field_exprs})))",
        )
        .selectExpr(
            "bigint(place) AS index",
            "date",
            "ticker",
            *(
                f"{whole_number(name) if name == 'volume' else number(name)} AS {name}"
                for name in _FIELDS
            ),
        )
    )


def audit_downloads(downloads: DataFrame) -> DataFrame:
    """Count each file's tickers, valid and malformed lines, unknown columns and tickers with no close."""
    header_stats = aggregate_by(
        _get_field_positions(_parse_header_columns(downloads)),
        ["download_id"],
        "count(1) AS tickers",
        "collect_list(close) AS close_places",
        "count(adjusted_close) AS adjusted_columns",
        "sum(unknown_columns) AS unknown_columns",
    )
    has_close = f"exists(valid, cells -> {number('cells[place]')} IS NOT NULL)"
    num_tickers_with_close = (
        f"size(filter(coalesce(close_places, array()), place -> {has_close}))"
    )
    return (
        _with_column_count(downloads.join(header_stats, "download_id", "left"))
        .fillna(0, ["tickers", "adjusted_columns", "unknown_columns"])
        .selectExpr("*", f"transform({_DATA_LINES}, line -> split(line, ',')) AS body")
        .selectExpr("*", f"filter(body, cells -> {_is_valid_line('cells')}) AS valid")
        .selectExpr(
            "download_id",
            "tickers AS ticker_count",
            "bigint(size(valid)) AS valid_lines",
            "bigint(size(body) - size(valid)) AS bad_lines",
            "tickers = 0 OR size(valid) = 0 AS is_empty",
            f"tickers - {num_tickers_with_close} AS tickers_without_close",
            "adjusted_columns > 0 AS has_adjusted_close",
            "unknown_columns",
        )
    )

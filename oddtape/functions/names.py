"""Standardize bar column names across sources."""

from pyspark.sql import DataFrame

# Maps lowercase source column aliases to their standard names.
_STANDARD_NAMES = {
    "row_index": "index",
    "bar_date": "date",
    "bar_epoch": "date",
    "bar_time": "date",
    "open_price": "open",
    "high_price": "high",
    "low_price": "low",
    "close_price": "close",
    "adj close": "adjusted_close",
    "adjustedclose": "adjusted_close",
}


def standard_name(column: str) -> str:
    """Return the standard name for a source column, ignoring case."""
    return _STANDARD_NAMES.get(column.lower(), column.lower())


def with_standard_names(df: DataFrame) -> DataFrame:
    return df.toDF(*map(standard_name, df.columns))

"""Filter bars to each market's lookback period."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddtape.settings import LOOKBACK_MONTHS


def market_lookback_months(
    lookback_months: Mapping[str, int] = LOOKBACK_MONTHS,
) -> Column:
    """Return the lookback in months for each row's market, or null if none is configured."""
    map_args = [F.lit(item) for pair in lookback_months.items() for item in pair]
    return F.try_element_at(F.create_map(*map_args), F.col("market"))


def filter_within_lookback(
    bars: DataFrame, as_of: date, lookback_months: Mapping[str, int] = LOOKBACK_MONTHS
) -> DataFrame:
    """Keep bars dated after the start of their market's lookback period and on or before `as_of`."""
    start_date = F.add_months(F.lit(as_of), -market_lookback_months(lookback_months))
    return bars.filter((F.col("date") > start_date) & (F.col("date") <= F.lit(as_of)))

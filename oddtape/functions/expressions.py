"""Helpers for writing DataFrame transformations as SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comma_separated(expressions: Iterable[str]) -> str:
    """Join expressions with commas."""
    return ", ".join(expressions)


def evaluate_once(expression: str) -> str:
    """Wrap a select expression so it is evaluated once per row, however often it is referenced.

    Predicate pushdown inlines a column's definition into every pushed filter. Spark cannot push
    such a filter through a generator, so an expensive parse or division is not repeated.
    """
    return f"explode(array({expression}))"


def aggregate_by(df: DataFrame, keys: Iterable[str], *aggregates: str) -> DataFrame:
    """Group `df` by the `keys` columns and compute the SQL `aggregates`."""
    return df.groupBy(*keys).agg(*map(F.expr, aggregates))

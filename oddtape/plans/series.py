"""Incrementally maintain per-ticker time series tables and their calendar indexes.

The calendar is written before the rows it indexes, so after an interrupted run it may list dates
from the incomplete batch. This is harmless because that batch is reprocessed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from oddtape.execution.sizing import CheckpointResult
from oddtape.operators import incremental
from oddtape.sources.warehouse import Warehouse
from oddtape.tables import Table, get_calendar_table


def index(warehouse: Warehouse, table: Table) -> None:
    """Build the calendar index for `table` if it is missing or predates the last overwrite."""
    calendar_table = get_calendar_table(table)
    base_version = warehouse.stamp(table).partition(".")[0]
    if (
        not warehouse.exists(calendar_table)
        or warehouse.notes(calendar_table).get("series") != base_version
    ):
        calendar_df = incremental.build_calendar(warehouse.read(table))
        warehouse.replace(calendar_table, calendar_df, notes={"series": base_version})


def compute_changes(
    warehouse: Warehouse,
    table: Table,
    bars: CheckpointResult,
    transform: Callable[[DataFrame], DataFrame],
    context: int,
) -> CheckpointResult:
    """Return the rows of `table` that `bars` insert or update, for the caller to merge.

    Reads only the months within `context` rows of a bar; see `incremental.compute_series_changes`.
    """
    index(warehouse, table)
    affected_months = incremental.find_affected_months(
        warehouse.read(get_calendar_table(table)), bars, context
    )
    if affected_months.metrics["grown"]:
        warehouse.merge(
            get_calendar_table(table), affected_months.rows.filter("has_grown")
        )
    return incremental.compute_series_changes(
        warehouse.read_by_month(table), bars, affected_months, transform, context
    )

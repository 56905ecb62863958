"""The table storage interface used by full-rebuild jobs."""

from collections.abc import Mapping
from types import MappingProxyType
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from oddtape.tables import Table

# Short key-value pairs stored with a table's rows that describe how they were produced.
TableMetadata = Mapping[str, str]
EMPTY_METADATA: TableMetadata = MappingProxyType({})


class Store(Protocol):
    """A table store, implemented by the Parquet `Warehouse` and the JDBC `Database`."""

    spark: SparkSession

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows."""

    def notes(self, table: Table) -> TableMetadata:
        """Return the metadata stored with the table's current rows."""

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        *,
        require_rows: bool = False,
        notes: TableMetadata = EMPTY_METADATA
    ) -> None:
        """Overwrite the table with `rows`.

        With `require_rows`, empty input raises `EmptyTableError` and leaves the table unchanged.
        """

"""JDBC reader and writer for relational database tables."""

from collections.abc import Mapping
from urllib.parse import urlparse

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oddtape.errors import EmptyTableError, PipelineError
from oddtape.execution.scratch import is_local, materialize, scratch_path
from oddtape.functions.expressions import comma_separated
from oddtape.functions.names import standard_name, with_standard_names
from oddtape.sources.store import EMPTY_METADATA, TableMetadata
from oddtape.tables import Table

# Spark config keys with this prefix are JDBC options, e.g. `spark.oddtape.jdbc.url`.
JDBC_CONF_PREFIX = "spark.oddtape.jdbc."

_DEFAULT_OPTIONS = {
    "numPartitions": "8",
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}

_MAX_WRITE_ATTEMPTS = 3

# Candidate partition columns for parallel JDBC reads, in order of preference.
_PARTITION_COLUMNS = ("index", "date")

# Derby's maximum VARCHAR length, and the suffix of the indicator column that encodes the
# non-finite value behind a null DOUBLE: 1 or -1 for an infinity, 0 for NaN.
_DERBY_MAX_VARCHAR_LENGTH = 32_672
_NON_FINITE_SUFFIX = "_non_finite"

# Each metadata entry is stored as a column with this prefix, so it is written with the data.
_METADATA_PREFIX = "note_"


class Database:
    """A table store configured with Spark JDBC `options`, such as `url`, `user` and `password`.

    `numPartitions` sets the number of parallel connections. Table `layer.name` is stored in the
    database schema `layer`, unless overridden in `table_names`. The database must support ANSI
    quoted identifiers, as PostgreSQL and Derby do.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: Mapping[str, str],
        table_names: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self._options = {**_DEFAULT_OPTIONS, **options}
        self._table_names = dict(table_names or {})

    def name_of(self, table: Table) -> str:
        return self._table_names.get(table.name, table.name)

    def read(self, table: Table) -> DataFrame:
        """Read a table in parallel. Columns outside its declared schema are passed through."""
        return _conform_to_schema(self._scan(self.name_of(table)), table)

    def query(self, sql: str, schema_table: Table | None = None) -> DataFrame:
        """Push a query down to the database and read its result in parallel."""
        df = self._scan(f"({sql}) query_result")
        return df if schema_table is None else _conform_to_schema(df, schema_table)

    def notes(self, table: Table) -> TableMetadata:
        """Return the metadata stored with the table's rows. An empty table has none."""
        row = self._first_row(
            f"SELECT * FROM {self.name_of(table)} FETCH FIRST 1 ROW ONLY"
        )
        record = row.asDict() if row else {}
        return {
            key.removeprefix(_METADATA_PREFIX): record[key]
            for key in record
            if key.startswith(_METADATA_PREFIX)
        }

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        *,
        require_rows: bool = False,
        notes: TableMetadata = EMPTY_METADATA,
    ) -> None:
        """Drop the table and recreate it from `rows`.

        The input is materialized first, so an upstream failure leaves the existing table intact. A
        task retried after committing inserts duplicates, so a row count mismatch retries the write.
        """
        table_name = self.name_of(table)
        is_derby = self._options["url"].startswith("jdbc:derby:")
        metadata_columns = {
            _METADATA_PREFIX + key: F.lit(value) for key, value in notes.items()
        }
        rows = rows.selectExpr(*table.columns).withColumns(metadata_columns)
        rows = materialize(_to_derby_layout(rows) if is_derby else rows)
        expected_count = rows.count()
        if require_rows and not expected_count:
            raise EmptyTableError(
                f"no rows for {table.name}; the stored table is unchanged"
            )
        options = {**self._options, "dbtable": table_name}
        split_dfs = [rows]
        if is_derby and (string_columns := _get_columns_by_type(rows, "string")):
            column_types = (
                f"`{name}` VARCHAR({_DERBY_MAX_VARCHAR_LENGTH})"
                for name in string_columns
            )
            options["createTableColumnTypes"] = comma_separated(column_types)
            split_dfs = _split_by_nulls(rows, string_columns)
        for _ in range(_MAX_WRITE_ATTEMPTS):
            for index, split_df in enumerate(split_dfs):
                mode = "append" if index else "overwrite"
                split_df.write.format("jdbc").options(**options).mode(mode).save()
            (written_count,) = self._first_row(
                f"SELECT COUNT(*) AS row_count FROM {table_name}"
            )
            if written_count == expected_count:
                return
        raise PipelineError(
            f"{table_name} holds {written_count} rows instead of {expected_count}"
        )

    def _scan(self, relation: str) -> DataFrame:
        unpartitioned_df = self._reader(relation).load()
        stored_names = {standard_name(name): name for name in unpartitioned_df.columns}
        column = next(
            (stored_names[c] for c in _PARTITION_COLUMNS if c in stored_names), None
        )
        if column is None:
            return unpartitioned_df
        lower, upper = self._first_row(
            f'SELECT MIN("{column}") AS low_end, MAX("{column}") AS high_end FROM {relation}'
        )
        if lower == upper:
            return unpartitioned_df
        bounds = {
            "partitionColumn": column,
            "lowerBound": str(lower),
            "upperBound": str(upper),
        }
        return self._reader(relation).options(**bounds).load()

    def _first_row(self, sql: str) -> tuple:
        return self._reader(f"({sql}) one_row").load().first()

    def _reader(self, relation: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._options, dbtable=relation)


def _conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Standardize column names and cast columns whose types differ from the declared schema."""
    rows = with_standard_names(rows)
    indicators = {
        name.removesuffix(_NON_FINITE_SUFFIX): name
        for name in rows.columns
        if _NON_FINITE_SUFFIX in name
    }
    rows = rows.withColumns(
        {
            name: F.coalesce(name, F.col(indicator) * float("inf"))
            for name, indicator in indicators.items()
        }
    ).drop(
        *indicators.values(),
        *(name for name in rows.columns if name.startswith(_METADATA_PREFIX)),
    )
    declared_types = {
        field.name: field.dataType for field in StructType.fromDDL(table.schema)
    }
    return rows.withColumns(
        {
            field.name: F.col(field.name).cast(declared_types[field.name])
            for field in rows.schema
            if declared_types.get(field.name, field.dataType) != field.dataType
        }
    )


def _get_columns_by_type(rows: DataFrame, data_type: str) -> list[str]:
    return [name for name, column_type in rows.dtypes if column_type == data_type]


def _to_derby_layout(rows: DataFrame) -> DataFrame:
    """Encode non-finite doubles in a data-independent schema. Oversized strings raise an error."""
    column_exprs = {}
    for name in _get_columns_by_type(rows, "double"):
        is_finite = f"abs(`{name}`) < double('inf')"
        column_exprs[name] = f"IF({is_finite}, `{name}`, NULL)"
        column_exprs[name + _NON_FINITE_SUFFIX] = (
            f"IF({is_finite}, NULL, int(nanvl(sign(`{name}`), 0)))"
        )
    for name in _get_columns_by_type(rows, "string"):
        is_too_long = f"octet_length(encode(`{name}`, 'UTF-16BE')) > {2 * _DERBY_MAX_VARCHAR_LENGTH}"
        column_exprs[name] = (
            f"IF({is_too_long}, raise_error('a {name} is too long for Derby'), `{name}`)"
        )
    return rows.withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})


def _split_by_nulls(rows: DataFrame, string_columns: list[str]) -> list[DataFrame]:
    """Split rows by which string columns are null, dropping those columns from each split.

    Spark cannot write a null VARCHAR to Derby, so the insert must omit the column. The first split
    has all columns and is used to create the table.
    """
    null_columns = F.array_compact(
        F.array(*(F.when(F.isnull(name), F.lit(name)) for name in string_columns))
    )
    patterns_df = (
        rows.select(null_columns.alias("absent")).filter("size(absent) > 0").distinct()
    )
    patterns = [
        [],
        *(pattern for (pattern,) in patterns_df.take(2 ** len(string_columns))),
    ]
    return [
        rows.filter(null_columns == F.lit(pattern)).drop(*pattern)
        for pattern in patterns
    ]


def get_session_jdbc_options(spark: SparkSession) -> dict[str, str]:
    """Return the JDBC options set in the session config under `JDBC_CONF_PREFIX`."""
    return {
        key.removeprefix(JDBC_CONF_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_CONF_PREFIX)
    }


def create_embedded_jdbc_options(spark: SparkSession) -> dict[str, str]:
    """Return JDBC options for a new, empty embedded Derby database, which needs no server.

    Other processes cannot open the database, so it only works in local mode.
    """
    location = urlparse(scratch_path(spark, "database"))
    if not is_local(spark) or location.scheme not in ("", "file"):
        raise PipelineError(
            f"set {JDBC_CONF_PREFIX}url to a database that all executors can reach"
        )
    spark._jvm.System.setProperty("derby.stream.error.file", f"{location.path}.log")
    return {"url": f"jdbc:derby:{location.path};create=true"}

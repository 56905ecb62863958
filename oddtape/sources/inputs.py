"""Readers for the input tables in a source directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from oddtape import tables
from oddtape.functions.names import with_standard_names
from oddtape.tables import Table


def get_input_path(source: str, table: Table) -> str:
    return f"{source}/{table.name}.parquet"


def read_input(spark: SparkSession, source: str, table: Table) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(table.schema).parquet(get_input_path(source, table))


def read_versions(
    spark: SparkSession, source: str, table: Table = tables.STOCK_BARS
) -> DataFrame:
    """Read all fetched bar versions with standardized column names."""
    return with_standard_names(read_input(spark, source, table))


def read_bronze(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """Read the bronze bars for the JSON feed and the wide feed."""
    return (
        _read_with_schema_drift(spark, source, tables.SOURCE_JSON_BARS),
        _read_with_schema_drift(spark, source, tables.SOURCE_WIDE_BARS),
    )


def _read_with_schema_drift(
    spark: SparkSession, source: str, table: Table
) -> DataFrame:
    """Read the stored columns with their declared types, so callers can detect schema drift."""
    path = get_input_path(source, table)
    declared_fields = {field.name: field for field in StructType.fromDDL(table.schema)}
    stored_schema = spark.read.option("mergeSchema", True).parquet(path).schema
    schema = StructType(
        [declared_fields.get(field.name.lower(), field) for field in stored_schema]
    )
    return spark.read.schema(schema).parquet(path)


def read_ticker_lists(
    spark: SparkSession, source: str, config_path: str | None = None
) -> DataFrame:
    """Read the `ticker_lists` table, or load the JSON files at `config_path` into its schema."""
    if config_path is None:
        return read_input(spark, source, tables.TICKER_LISTS)
    return spark.read.text(config_path, wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS list_id", "value AS payload"
    )

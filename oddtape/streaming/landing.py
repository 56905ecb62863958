"""Streaming file sources for Parquet landing directories."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from oddtape.execution.scratch import scratch_path
from oddtape.functions.names import with_standard_names
from oddtape.sources.inputs import read_input
from oddtape.tables import Table

REPLAY_BATCHES = 3

# Small row groups keep reads parallel: a micro-batch has fewer files than there are cores, and
# Spark splits files only at row group boundaries.
_ROW_GROUP_BYTES = 8 * 2**20


def read_landing_stream(
    spark: SparkSession,
    landing_path: str,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an input table's files with its declared schema and standardized column names."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return with_standard_names(reader.parquet(landing_path))


def replay_as_stream(
    spark: SparkSession, source: str, table: Table, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay an entire input table, unchanged, in `num_batches` or slightly more micro-batches.

    This backfills a streaming job without an oversized first batch.
    """
    input_df = read_input(spark, source, table)
    landing_path = scratch_path(spark, table.name)
    write_options = {
        "maxRecordsPerFile": ceil(input_df.count() / num_batches),
        "parquet.block.size": _ROW_GROUP_BYTES,
    }
    input_df.write.options(**write_options).parquet(landing_path)
    staged_df = spark.read.schema(table.schema).parquet(landing_path)
    num_files = staged_df.select("_metadata.file_path").distinct().count()
    return read_landing_stream(
        spark, landing_path, table, _compute_files_per_batch(num_files, num_batches)
    )


def _compute_files_per_batch(num_files: int, num_batches: int) -> int:
    """Return the files per batch, rounding up unless that yields fewer batches than requested."""
    rounded_up = ceil(num_files / num_batches)
    return (
        rounded_up
        if rounded_up * (num_batches - 1) < num_files
        else max(num_files // num_batches, 1)
    )

"""Shared streaming helpers: deduplication, file and `foreachBatch` sinks, and query startup."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from oddtape.execution.scratch import is_local
from oddtape.kernels.copies import is_first_in_batch
from oddtape.sources.warehouse import Warehouse
from oddtape.tables import Table


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep one row per `key`, no matter how late its duplicates arrive.

    Spark routes all duplicates of a key to the task that holds its state, so they are pre-filtered
    before the shuffle; only the keys leave the JVM for this. State holds one ID per distinct row.
    """
    is_first_udf = F.arrow_udf(is_first_in_batch, "boolean").asNondeterministic()
    return stream_df.filter(is_first_udf(key)).dropDuplicates([key])


def append_to_log(
    stream_df: DataFrame, warehouse: Warehouse, log_table: Table, interval: str | None
) -> StreamingQuery:
    """Append a stream to a log table using Spark's exactly-once file sink."""
    writer = stream_df.selectExpr(*log_table.columns).writeStream.format("parquet")
    writer = writer.option("path", warehouse.location(log_table)).partitionBy(
        *log_table.partition_by
    )
    return _start_query(writer, warehouse, log_table, interval)


def maintain_table(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    process_batch: Callable[[DataFrame], object],
    interval: str | None,
) -> StreamingQuery:
    """Update `table` by calling `process_batch` on each micro-batch, creating it empty if missing.

    Spark replays the unfinished batch after a restart, so `process_batch` must be idempotent.
    """
    warehouse.create_if_missing(table)
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    return _start_query(writer, warehouse, table, interval)


def _start_query(
    writer: DataStreamWriter, warehouse: Warehouse, table: Table, interval: str | None
) -> StreamingQuery:
    """Start the query with a trigger `interval`, such as "1 minute", or `availableNow` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = warehouse.root.path(f"streams/{table.name}")
    with _local_state_partitions(warehouse.spark):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _local_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Use one state partition per core in local mode, unless shuffle partitions are set explicitly.

    Spark never coalesces state partitions, and the default of 200 takes minutes on one machine.
    """
    conf_key = "spark.sql.shuffle.partitions"
    if not is_local(spark) or spark.conf.get(conf_key, None):
        yield
        return
    spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)

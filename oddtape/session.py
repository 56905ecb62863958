"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up the small checkpoints that a long-running stream creates in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state retains every ID seen, so use RocksDB to let it grow beyond the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A shuffled bar is about 12 bytes, so the 1 MB default would over-coalesce, leaving cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # One micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "oddtape", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, memory and parallelism come from `spark-submit`."""
    conf = {**_DEFAULT_SPARK_CONF, **(extra_conf or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()

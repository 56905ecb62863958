"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import atexit
import shutil
import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from oddtape.errors import PipelineError
from oddtape.execution.files import Folder

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_app_scratch_dirs: dict[str, str] = {}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    configured_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise PipelineError(
            f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="oddtape-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory that is cleaned up on application exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _app_scratch_dirs:
        _app_scratch_dirs[checkpoint_dir] = Folder(
            spark, checkpoint_dir
        ).make_temporary(f"oddtape-{uuid4().hex}")
    return f"{_app_scratch_dirs[checkpoint_dir]}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back. Use for large results that are scanned by column.

    `partition_by` names a low-cardinality column with non-empty values that later steps filter on.
    """
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path, partitionBy=partition_by)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return materialized_df.select(df.columns) if partition_by else materialized_df


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to a reliable checkpoint. Cheaper than Parquet for small results."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return df.checkpoint()

"""Helpers that choose broadcast joins based on actual row counts."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from oddtape.execution.scratch import checkpoint

# Config key for the broadcast row limit. Assumes narrow rows of a few keys and numeric columns.
BROADCAST_ROWS_SETTING = "spark.oddtape.maxBroadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000


def get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, None) or _DEFAULT_BROADCAST_ROWS)


def can_broadcast(spark: SparkSession, row_count: int) -> bool:
    return row_count <= get_broadcast_limit(spark)


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to `rows` if `row_count` is within the broadcast limit.

    Otherwise the join shuffles, and adaptive query execution handles skewed keys.
    """
    return F.broadcast(rows) if can_broadcast(rows.sparkSession, row_count) else rows


@dataclass(frozen=True)
class CheckpointResult:
    """A checkpointed DataFrame, with its row count and metrics collected in the same pass."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the row count is low enough for `as_join_side` to broadcast."""
        return can_broadcast(self.rows.sparkSession, self.count)

    def as_join_side(self, derived_df: DataFrame | None = None) -> DataFrame:
        """Return `rows`, or a `derived_df` with at most as many rows, broadcast if small."""
        return broadcast_if_small(
            self.rows if derived_df is None else derived_df, self.count
        )


def checkpoint_with_metrics(rows: DataFrame, *metrics: str) -> CheckpointResult:
    """Checkpoint `rows`, collecting the row count and aliased SQL aggregates in the same pass."""
    observation = Observation()
    aggregates = map(F.expr, ("count(1) AS _count", *metrics))
    checkpointed_df = checkpoint(rows.observe(observation, *aggregates))
    observed_metrics = dict(observation.get)
    return CheckpointResult(
        checkpointed_df, observed_metrics.pop("_count"), observed_metrics
    )


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Checkpoint a lookup table and add a broadcast hint if it is small enough."""
    return checkpoint_with_metrics(rows).as_join_side()

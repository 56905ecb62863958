"""Deduplication, ranking and range partitioning for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddtape.execution.scratch import materialize
from oddtape.execution.sizing import prepare_lookup_table
from oddtape.functions.expressions import comma_separated, aggregate_by


def keep_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row by the `order_by` columns; nulls sort first.

    Partial aggregation reduces a hot key to one row per task before the shuffle. The remaining
    columns break ties, which makes the result deterministic.
    """
    columns = df.columns
    tiebreakers = [name for name in columns if name not in (*keys, *order_by)]
    deduplicated_df = aggregate_by(
        df, keys, f"max(struct({comma_separated([*order_by, *tiebreakers])})) AS winner"
    )
    return deduplicated_df.selectExpr(
        *(name if name in keys else f"winner.{name}" for name in columns)
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Keep each key's first `n` rows by the SQL `order_by`, numbered from 1 in `position`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the limit in
    every task before the shuffle.
    """
    position_expr = f"row_number() OVER (PARTITION BY {comma_separated(keys)} ORDER BY {order_by}) AS position"
    return df.selectExpr("*", position_expr).filter(f"position <= {n:d}")


def partition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort rows into range partitions of similar size by the ascending `order_by` expressions.

    Adds `slice`, the partition ID, and `slice_row`, a row ID that is consecutive within a
    partition. The result is materialized, because recomputing it could change the range bounds.
    """
    sort_columns = [F.expr(expression) for expression in order_by]
    return materialize(
        df.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .selectExpr(
            "*",
            "spark_partition_id() AS slice",
            "monotonically_increasing_id() AS slice_row",
        )
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Number each key's rows from 1 by the ascending `order_by` expressions. Keys must be non-null.

    `row_number` would sort a whole market in one task. Here each task sorts one range partition,
    and only the partition sizes are accumulated per key.
    """
    partitioned_df = partition_by_range(df, [*keys, *order_by])
    partition_keys = [*keys, "slice"]
    cumulative_count = (
        f"sum(slice_size) OVER (PARTITION BY {comma_separated(keys)} ORDER BY slice)"
    )
    offsets = aggregate_by(
        partitioned_df,
        partition_keys,
        "count(1) AS slice_size",
        "max(slice_row) AS last_row",
    ).selectExpr(*partition_keys, f"{cumulative_count} - last_row AS shift")
    return partitioned_df.join(
        prepare_lookup_table(offsets), partition_keys
    ).selectExpr(*df.columns, f"slice_row + shift AS {output_column}")

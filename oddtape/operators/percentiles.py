"""Exact percentiles for groups of any size.

Spark's `percentile` collects all of a group's distinct values in one task. This module instead
finds the two values around each percentile by iterative histogram refinement: count the values per
bucket, find the bucket containing the target rank, and repeat within it. Only counts are shuffled.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from oddtape.execution.sizing import checkpoint_with_metrics
from oddtape.functions.expressions import comma_separated, aggregate_by
from oddtape.functions.numeric import log_bucket

_NUM_BUCKETS = 65_536
_HISTOGRAM_AGGREGATES = (
    "count(1) AS bucket_rows",
    "min(value) AS bucket_low",
    "max(value) AS bucket_high",
)


def compute_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percents: Sequence[float],
    num_buckets: int = _NUM_BUCKETS,
) -> DataFrame:
    """Compute linearly interpolated percentiles of a column of finite values, per key.

    Returns the keys, `pct`, `row_count` and `percentile`. `df` is scanned twice, plus once for
    each factor of `num_buckets` by which a target bucket is oversized, so materialize it first.
    """
    values = df.selectExpr(*keys, f"{column} AS value").filter("value IS NOT NULL")
    target_keys = [*keys, "pct", "row_count", "fraction", "is_upper"]
    rank_buckets = _find_rank_bucket(
        _build_initial_histogram(values, keys, percents), target_keys
    )
    while True:
        checkpoint = checkpoint_with_metrics(
            rank_buckets, "max(IF(low < high, candidates, 0)) AS widest"
        )
        max_candidates = checkpoint.metrics["widest"] or 0
        if not max_candidates:
            rank_buckets = checkpoint.rows
            break
        candidates = values.join(checkpoint.as_join_side(), list(keys)).filter(
            "value BETWEEN low AND high"
        )
        bucket_expr = f"""IF(candidates <= {num_buckets} OR low = high, value,
            floor((value - low) / (high - low) * {num_buckets})) AS bucket"""
        histogram = aggregate_by(
            candidates.selectExpr("*", bucket_expr),
            [*target_keys, "wanted", "bucket"],
            *_HISTOGRAM_AGGREGATES,
        )
        rank_buckets = _find_rank_bucket(histogram.repartition(*keys), target_keys)
        if max_candidates <= num_buckets:
            break
    return aggregate_by(
        rank_buckets,
        [*keys, "pct", "row_count"],
        "min(low) + (max(low) - min(low)) * max(fraction) AS percentile",
    )


def _build_initial_histogram(
    values: DataFrame, keys: Sequence[str], percents: Sequence[float]
) -> DataFrame:
    """Build each key's histogram, replicated for the lower and upper rank of every percentile."""
    if not all(0 <= percent <= 100 for percent in percents):
        raise ValueError(f"percents must lie between 0 and 100, got {list(percents)}")
    # Use decimals, because in floating point 7% of 100 rows is slightly more than 7.
    percent_literals = comma_separated(
        f"{Decimal(str(percent)):f}BD" for percent in sorted(set(percents))
    )
    rank_expr = "((row_count - 1) * exact_pct * 0.01BD)"
    bucketed_df = values.selectExpr("*", f"{log_bucket('value')} AS bucket")
    return (
        aggregate_by(bucketed_df, [*keys, "bucket"], *_HISTOGRAM_AGGREGATES)
        .selectExpr(
            "*",
            f"sum(bucket_rows) OVER (PARTITION BY {comma_separated(keys)}) AS row_count",
        )
        .selectExpr("*", f"explode(array({percent_literals})) AS exact_pct")
        .selectExpr("*", "explode(array(false, true)) AS is_upper")
        .selectExpr(
            "*",
            "double(exact_pct) AS pct",
            f"double({rank_expr} - floor({rank_expr})) AS fraction",
            f"bigint(IF(is_upper, ceil({rank_expr}), floor({rank_expr}))) AS wanted",
        )
    )


def _find_rank_bucket(histogram: DataFrame, target_keys: Sequence[str]) -> DataFrame:
    """Keep the bucket containing each target rank (`wanted`), and make the rank relative to it."""
    cumulative_count = f"sum(bucket_rows) OVER (PARTITION BY {comma_separated(target_keys)} ORDER BY bucket)"
    return histogram.selectExpr(
        *target_keys,
        f"wanted - ({cumulative_count} - bucket_rows) AS wanted",
        "bucket_rows AS candidates",
        "bucket_low AS low",
        "bucket_high AS high",
    ).filter("wanted >= 0 AND wanted < candidates")

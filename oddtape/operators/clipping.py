"""Compute each market-day's mean and standard deviation with iterative sigma clipping.

One scan per iteration would be slow, and one task per market-day would have unbounded input.
Instead, a single scan aggregates each day into a histogram with exact moments per bucket, and a
task clips whole buckets for as many iterations as possible. If a threshold falls inside a bucket,
only that day is rescanned within its new bounds. The result is exact.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from oddtape.execution.sizing import checkpoint_with_metrics
from oddtape.functions.expressions import aggregate_by
from oddtape.functions.numeric import to_basis_points, log_bucket
from oddtape.kernels.sigma_clip import CLIPPED_SCHEMA, clip_histogram
from oddtape.operators.peers import DIGIT_AGGREGATES, with_digits
from oddtape.tables import MARKET_DAY_KEY


def compute_clipped_baseline(returns: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Drop returns more than `num_stddevs` standard deviations from the mean until convergence.

    `returns` may be scanned more than once, so it should be materialized.
    """
    if num_stddevs < 1:
        raise ValueError("clipping within one deviation could remove every return")
    projected = returns.selectExpr(*MARKET_DAY_KEY, "daily_variation_pct")
    values = with_digits(projected.where("daily_variation_pct IS NOT NULL"))
    bucket = f"{log_bucket(to_basis_points('daily_variation_pct'))} AS bucket"
    pending, scan_results = values, []
    while True:
        histograms = aggregate_by(
            pending.selectExpr("*", bucket),
            [*MARKET_DAY_KEY, "scale", "bucket"],
            *DIGIT_AGGREGATES,
        )
        clipped = checkpoint_with_metrics(
            histograms.groupBy(*MARKET_DAY_KEY).applyInArrow(
                lambda hist: clip_histogram(hist, num_stddevs),
                from_arrow_schema(CLIPPED_SCHEMA),
            ),
            "count_if(NOT settled) AS unsettled",
        )
        scan_results.append(clipped.rows)
        if not clipped.metrics["unsettled"]:
            break
        bounds = clipped.rows.where("NOT settled").select(
            *MARKET_DAY_KEY, "lowest", "highest"
        )
        pending = values.join(clipped.as_join_side(bounds), list(MARKET_DAY_KEY)).where(
            "daily_variation_pct BETWEEN lowest AND highest"
        )
    return aggregate_by(
        reduce(DataFrame.unionByName, scan_results),
        MARKET_DAY_KEY,
        "max(return_count) AS return_count",
        "max(kept_count) AS kept_count",
        "int(sum(steps)) AS rounds",
        "max(mean) AS clipped_mean",
        "max(stddev) AS clipped_stddev",
    )

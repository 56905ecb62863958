"""Sigma-clip the return histogram of one market and date, using exact integer arithmetic."""

from bisect import bisect_left, bisect_right
from decimal import ROUND_CEILING, ROUND_FLOOR, Context, Decimal
from itertools import accumulate
from math import isqrt

import pyarrow as pa

from oddtape.kernels.day_totals import safe_divide

CLIPPED_SCHEMA = pa.schema(
    {
        "market": pa.string(),
        "date": pa.date32(),
        "return_count": pa.int64(),
        "steps": pa.int32(),
        "settled": pa.bool_(),
        "lowest": pa.float64(),
        "highest": pa.float64(),
        "kept_count": pa.int64(),
        "mean": pa.float64(),
        "stddev": pa.float64(),
    }
)


def clip_histogram(histogram: pa.Table, n_sigma: int) -> pa.Table:
    """Iteratively drop outlier buckets and return one row matching `CLIPPED_SCHEMA`.

    If an iteration drops nothing, clipping has converged: the row is `settled` and has the day's
    statistics. If an iteration would split a bucket, the row has only that iteration's bounds,
    `lowest` and `highest`. The mean, standard deviation and bounds are in percent.
    """
    lows, highs, counts, *sums = zip(
        *sorted(map(_rescale_to_basis_points, *_bucket_columns(histogram)))
    )
    prefix_sums = [list(accumulate(column, initial=0)) for column in (counts, *sums)]
    result = {name: histogram[name][0].as_py() for name in ("market", "date")}
    result.update(return_count=sum(counts), steps=0)
    start, stop = 0, len(histogram)
    while True:
        count, total, squares = (prefix[stop] - prefix[start] for prefix in prefix_sums)
        scaled_variance = max(count * squares - total * total, 0)
        # Keep a value if |count * value - total| <= n_sigma * sqrt(scaled_variance).
        max_deviation = isqrt(n_sigma * n_sigma * scaled_variance)
        lower = -((max_deviation - total) // count)
        upper = (total + max_deviation) // count
        if not scaled_variance or (lower <= lows[start] and highs[stop - 1] <= upper):
            mean, stddev = (
                safe_divide(x, 100 * count)
                for x in (total, Decimal(scaled_variance).sqrt())
            )
            result.update(settled=True, kept_count=count, mean=mean, stddev=stddev)
            break
        result["steps"] += 1
        start, stop = bisect_left(highs, lower, start), bisect_right(
            lows, upper, start, stop
        )
        if lows[start] < lower or upper < highs[stop - 1]:
            result.update(
                settled=False,
                lowest=_round_to_return_precision(
                    max(lower, lows[start]), ROUND_CEILING
                ),
                highest=_round_to_return_precision(
                    min(upper, highs[stop - 1]), ROUND_FLOOR
                ),
            )
            break
    return pa.Table.from_pylist([result], CLIPPED_SCHEMA)


def _bucket_columns(histogram: pa.Table) -> list[list]:
    int_columns = [
        histogram[name].to_numpy().tolist()
        for name in ("scale", "low", "high", "returns")
    ]
    decimal_columns = (
        histogram[name].cast(pa.string()).to_numpy() for name in ("total", "squares")
    )
    return int_columns + [list(map(int, column)) for column in decimal_columns]


def _rescale_to_basis_points(
    scale: int, low: int, high: int, count: int, total: int, squares: int
) -> tuple:
    factor = 10**scale
    return low * factor, high * factor, count, total * factor, squares * factor * factor


def _round_to_return_precision(basis_points: int, rounding: str) -> float:
    """Convert a bound to percent with 15 digits, like returns, so they compare exactly as doubles."""
    return float(Context(prec=15, rounding=rounding).divide(basis_points, 100))

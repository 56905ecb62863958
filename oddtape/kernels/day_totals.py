"""Merge each market-day's partial aggregates using arbitrary-precision integers.

A return is encoded as `digits` * 10^`scale` basis points. Each day has one partial aggregate per
`scale`, holding the sum (`total`) and sum of squares (`squares`) of its returns' `digits`. Each
result is rounded once, to a double.
"""

from collections.abc import Iterator
from decimal import Context, Decimal
from fractions import Fraction

import pyarrow as pa

_DECIMAL_CONTEXT = Context(prec=40)
_SIGNIFICANT_DIGITS = 15
# Integers up to this bound, and their differences, are exactly representable as doubles.
_MAX_EXACT_TOTAL = 2 * 10**_SIGNIFICANT_DIGITS

_MARKET_DAY_FIELDS = {"market": pa.string(), "date": pa.date32()}
_EXTREME_STRUCT = pa.struct(
    {
        "digits": pa.int64(),
        "variance": pa.float64(),
        "stddev": pa.float64(),
        "ratio": pa.float64(),
    }
)
MOMENTS_SCHEMA = pa.schema(
    _MARKET_DAY_FIELDS
    | dict.fromkeys(("bar_count", "return_count"), pa.int64())
    | dict.fromkeys(("return_sum", "return_sum_squares"), pa.float64())
)
BASELINES_SCHEMA = pa.schema(
    _MARKET_DAY_FIELDS
    | {"scale": pa.int32(), "return_count": pa.int64()}
    | dict.fromkeys(
        ("unit", "to_units", "centre", "day_offset", "day_spread"), pa.float64()
    )
    | dict.fromkeys(("step", "near_total", "rest_mean"), pa.float64())
    | dict.fromkeys(("lowest", "highest"), _EXTREME_STRUCT)
)


def moments(days: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield `MOMENTS_SCHEMA` batches with one row per market-day."""
    for batch in days:
        yield pa.RecordBatch.from_pylist(
            list(map(_compute_moments, batch.to_pylist())), MOMENTS_SCHEMA
        )


def baselines(days: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the inputs for leave-one-out peer statistics, with one row per market-day and scale.

    In multiples of `unit` basis points, `centre` is an integer near the day's mean, `day_offset`
    is the sum of the returns' deviations from it, and `day_spread` is count^2 times their variance.
    The day's sum is `near_total` * `step`, plus a remainder that adds `rest_mean` percent to every
    peer mean. Peer statistics are precomputed for each scale's `lowest` and `highest` return.
    """
    for batch in days:
        rows = [row for day in batch.to_pylist() for row in _compute_baselines(day)]
        yield pa.RecordBatch.from_pylist(rows, BASELINES_SCHEMA)


def safe_divide(numerator: int | Decimal, denominator: int | Decimal) -> float | None:
    """Return the quotient as the nearest double (may be infinite), or None on division by zero."""
    return (
        float(_DECIMAL_CONTEXT.divide(numerator, denominator)) if denominator else None
    )


def _merge_partial_sums(day: dict) -> tuple[int, int, int]:
    partials = [partial for partial in day["parts"] if partial["returns"]]
    return (
        sum(partial["returns"] for partial in partials),
        sum(int(partial["total"]) * 10 ** partial["scale"] for partial in partials),
        sum(int(partial["squares"]) * 100 ** partial["scale"] for partial in partials),
    )


def _compute_moments(day: dict) -> dict:
    count, total, sum_squares = _merge_partial_sums(day)
    return day | {
        "bar_count": sum(partial["bars"] for partial in day["parts"]),
        "return_count": count,
        "return_sum": safe_divide(total, 100) if count else None,
        "return_sum_squares": safe_divide(sum_squares, 100**2) if count else None,
    }


def _compute_baselines(day: dict) -> Iterator[dict]:
    count, total, sum_squares = _merge_partial_sums(day)
    peer_count = count - 1
    extremes = (
        (partial[bound] or 0, partial["scale"])
        for partial in day["parts"]
        for bound in ("low", "high")
    )
    max_abs_return = max(abs(digits) * 10**scale for digits, scale in extremes)
    # Tightly clustered returns exceed half the maximum magnitude, so are exact multiples of `unit`.
    unit = 10 ** max(len(str(max_abs_return // 2)) - _SIGNIFICANT_DIGITS, 0)
    centre = round(Fraction(total, max(count, 1) * unit))

    def compute_peer_stats(digits: int | None, scale_factor: int) -> dict | None:
        if digits is None:
            return None
        return_bps = digits * scale_factor
        scaled_variance = (
            peer_count * (sum_squares - return_bps * return_bps)
            - (total - return_bps) ** 2
        )
        return {
            "digits": digits,
            "variance": safe_divide(scaled_variance, (100 * peer_count) ** 2),
            "stddev": safe_divide(
                _DECIMAL_CONTEXT.sqrt(scaled_variance), 100 * peer_count
            ),
            "ratio": safe_divide(
                count * return_bps - total, _DECIMAL_CONTEXT.sqrt(scaled_variance)
            ),
        }

    for partial in day["parts"]:
        scale_factor = 10 ** partial["scale"]
        clamped_total = min(
            max(round(Fraction(total, scale_factor)), -_MAX_EXACT_TOTAL),
            _MAX_EXACT_TOTAL,
        )
        yield day | {
            "scale": partial["scale"],
            "return_count": count,
            "unit": float(unit),
            "to_units": scale_factor / unit,
            "centre": float(centre),
            "day_offset": (total - count * centre * unit) / unit,
            "day_spread": (count * sum_squares - total * total) / unit**2,
            "step": float(scale_factor),
            "near_total": float(clamped_total),
            "rest_mean": safe_divide(
                total - clamped_total * scale_factor, 100 * peer_count
            ),
            "lowest": compute_peer_stats(partial["low"], scale_factor),
            "highest": compute_peer_stats(partial["high"], scale_factor),
        }

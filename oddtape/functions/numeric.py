"""Rounding and bucketing of doubles."""


def round2(column: str) -> str:
    """Round to 15 significant digits, then to two decimals with ties away from zero.

    The first step absorbs floating-point noise: a move from 160 to 183 is 14.374999999999998
    percent in doubles and must become 14.38. NaN and infinity return null.

    Only values very close to a rounding midpoint need special handling. `midpoint_offset` is 200
    times the distance from the midpoint, free of rounding error because 200 is applied as
    128 + 64 + 8. `tolerance` is half a unit of the 15th digit on the same scale.
    """
    abs_value = f"abs({column})"
    scaled = f"{column} * 100"
    scaled_floor = f"floor({abs_value} * 100)"
    midpoint_offset = f"{abs_value} * 128 - (2 * {scaled_floor} + 1) + {abs_value} * 64 + {abs_value} * 8"
    tolerance = f"pow(10, floor(log10({abs_value})) - 12)"
    # Adding zero turns -0.0 into 0.0.
    return f"""(CASE
        WHEN abs({scaled} - rint({scaled})) + {abs_value} * 1e-12 < 0.5D
            THEN rint({scaled}) / 100
        WHEN {abs_value} < 1e12 THEN sign({column}) * ({scaled_floor} + int({midpoint_offset} >= -{tolerance})) / 100
        WHEN {abs_value} < double('inf') THEN double({_format_scientific(column)})
    END + 0D)"""


def to_basis_points(percent: str) -> str:
    """Convert a two-decimal percentage to whole basis points so that sums are exact."""
    return f"rint({percent} * 100)"


def basis_point_digits(percent: str) -> str:
    """Convert a rounded percentage to at most 15 basis-point digits; see `basis_point_scale`."""
    mantissa = f"replace(substring_index({_format_scientific(percent)}, 'e', 1), '.')"
    return f"""CASE WHEN abs({percent}) < 1e13 THEN bigint({to_basis_points(percent)})
        WHEN {percent} IS NOT NULL THEN bigint({mantissa}) END"""


def basis_point_scale(percent: str) -> str:
    """Return the base-10 exponent for `basis_point_digits`, which is 0 below 1e13 and for null."""
    exponent = f"int(substring_index({_format_scientific(percent)}, 'e', -1))"
    return f"IF(abs({percent}) >= 1e13, {exponent} - 12, 0)"


def _format_scientific(value: str) -> str:
    return f"format_string('%.14e', {value})"


def log_bucket(value: str) -> str:
    """Return an order-preserving, log-scale bucket ID that does not depend on the data's range.

    Integers up to about 2,000 each get their own bucket. Values up to a billion in magnitude
    span 85,000 buckets, and the full range of doubles spans three million.
    """
    return f"floor(sign({value}) * log1p(abs({value})) * 2048)"

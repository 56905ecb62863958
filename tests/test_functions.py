"""Rounding, bucketing, dates and number parsing."""

import math
import random
from datetime import date

import pytest

from oddtape.functions.dates import iso_day, utc_day
from oddtape.functions.numeric import log_bucket, round2
from oddtape.functions.parsing import number, whole_number
from tests import brute_force
from tests.support import make_df, session_setting, collect_sorted_tuples


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    def evaluate_expr(build_expr, data_type, values):
        df = make_df(spark, f"place int, value {data_type}", enumerate(values))
        return [
            result
            for _, result in collect_sorted_tuples(
                df.selectExpr("place", build_expr("value"))
            )
        ]

    with session_setting(spark, "spark.sql.ansi.enabled", request.param):
        yield evaluate_expr


def test_rounding_tolerates_float_error_and_rounds_half_away_from_zero(evaluate):
    values = [
        (183 - 160) / 160 * 100,
        -0.125,
        0.005,
        1e25,
        None,
        math.nan,
        math.inf,
        -math.inf,
    ]
    assert evaluate(round2, "double", values) == [
        14.38,
        -0.13,
        0.01,
        1e25,
        None,
        None,
        None,
        None,
    ]


def test_rounding_never_returns_negative_zero(evaluate):
    values = [-0.001, -0.0, -0.004999999999999990]
    assert list(map(str, evaluate(round2, "double", values))) == ["0.0"] * 3


def test_rounding_matches_decimal_arithmetic_near_midpoints(evaluate):
    rng = random.Random(1)
    midpoints = [
        (rng.randrange(10**digits) + 0.5) / 100
        for digits in range(14)
        for _ in range(12)
    ]
    values = [
        sign * (midpoint + ulp_offset * math.ulp(midpoint))
        for midpoint in midpoints
        for ulp_offset in range(-50, 4)
        for sign in (1, -1)
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(-3, 12) for _ in range(5_000)]
    assert evaluate(round2, "double", values) == list(map(brute_force.round2, values))


def test_buckets_preserve_order_and_separate_small_integers(evaluate):
    values = [-1.7e308, -1e9, *map(float, range(-2_000, 2_001)), 1e9, 1.7e308]
    buckets = evaluate(log_bucket, "double", values)
    assert buckets == sorted(set(buckets))


def test_converts_epoch_seconds_to_utc_date(evaluate):
    cases = {
        1704160800: date(2024, 1, 2),
        86_399: date(1970, 1, 1),
        -1: date(1969, 12, 31),
        253_402_300_799: date(9999, 12, 31),
        2**63 - 1: None,
        None: None,
    }
    assert evaluate(utc_day, "bigint", cases) == list(cases.values())


def test_parses_only_strictly_valid_iso_dates(evaluate):
    invalid = [
        "2026-02-29",
        "2026-2-3",
        "2026-02-03 ",
        "2026-02-03T10",
        "2026",
        "0000-01-01",
        "",
        None,
    ]
    assert (
        evaluate(iso_day, "string", ["2024-02-29", *invalid])
        == [date(2024, 2, 29)] + [None] * 8
    )


def test_parses_only_finite_decimal_numbers(evaluate):
    valid = {
        "24.610000610351562": 24.610000610351562,
        "-1": -1,
        "+.5": 0.5,
        "5.": 5,
        "1E3": 1000,
    }
    invalid = ["", "n/a", "NaN", "inf", "-Infinity", "12d", "12f", "0x1p3", ".", None]
    invalid += ["1e400", "9" * 400]
    assert evaluate(number, "string", [*valid, *invalid]) == [*valid.values()] + [
        None
    ] * len(invalid)


def test_parses_only_exact_integers_in_bigint_range(evaluate):
    valid = {"1200.0": 1200, "1.2e3": 1200, "-1": -1, str(2**63 - 1): 2**63 - 1}
    invalid = ["1200.5", str(2**63), "1e30", "1e999999999999", "n/a", "", "NaN", None]
    valid |= {
        "1200e-2": 12,
        "+7": 7,
        "-0.0e999": 0,
        "5." + "0" * 60 + "e0": 5,
        " 12 ": 12,
    }
    invalid += [
        "1e-30",
        "1200.00000000000000000001",
        "١٢",
        "0." + "9" * 40,
        "1e-999999999",
    ]
    assert evaluate(whole_number, "string", [*valid, *invalid]) == [*valid.values()] + [
        None
    ] * len(invalid)

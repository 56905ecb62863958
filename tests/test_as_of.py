"""Tests that the shuffle-free comparison of as-of and current features matches two separate builds."""

import random
from datetime import timedelta

import pytest

from oddtape.functions.expressions import comma_separated
from oddtape.operators import features
from oddtape.operators.series import with_own_features
from oddtape.operators.versions import get_current_bars
from oddtape.tables import CURRENT_BARS, STOCK_FEATURES, TICKER_DAY_KEY
from tests.made_up import NIGHTLY_FETCH_TIME, make_bar_version, generate_random_walk
from tests.support import (
    assert_rows_equal,
    day,
    make_df,
    get_physical_plan,
    session_setting,
    collect_sorted_tuples,
)

_WINDOW_SIZE = 3
_PREVIOUS_FETCH_TIME = NIGHTLY_FETCH_TIME - timedelta(1)


def make_bar_histories(tickers, num_days: int) -> list[tuple]:
    """Generate synthetic bars, all fetched before `NIGHTLY_FETCH_TIME`."""
    rng = random.Random(3)
    return [
        make_bar_version(
            "eua", ticker, day(2 * index), close, index, _PREVIOUS_FETCH_TIME
        )
        for ticker in tickers
        for index, close in enumerate(generate_random_walk(rng, num_days))
    ]


def build_expected_as_of_features(versions_df, cutoff):
    def compute_features(df):
        return features.build_features(get_current_bars(df), _WINDOW_SIZE).select(
            STOCK_FEATURES.columns
        )

    struct_expr = f"struct({comma_separated(STOCK_FEATURES.columns)})"
    current_df = compute_features(versions_df).selectExpr(
        *TICKER_DAY_KEY, f"{struct_expr} AS today"
    )
    return (
        compute_features(versions_df.filter(f"fetched_at < TIMESTAMP_NTZ '{cutoff}'"))
        .join(current_df, list(TICKER_DAY_KEY))
        .selectExpr(
            *STOCK_FEATURES.columns,
            f"{struct_expr} IS DISTINCT FROM today AS restated_since",
        )
    )


@pytest.mark.parametrize("shift", [-9, 0, 9])
def test_as_of_features_match_separate_builds_on_edge_cases(spark, shift):
    rng = random.Random(4)
    cutoff = NIGHTLY_FETCH_TIME + timedelta(shift)
    # Synthetic rows with null keys, invalid prices, duplicate IDs and market changes.
    edge_case_rows = [
        make_bar_version(
            rng.choice(["eua", "eua", "eua", "brasil", None]),
            rng.choice(["A", "B", "C", "NEW", None]),
            rng.choice([None, *map(day, range(30))]),
            rng.choice([None, 0.0, float("nan"), 1e200, *generate_random_walk(rng, 9)]),
            rng.choice([None, 1, 2]),
            rng.choice(
                [
                    None,
                    _PREVIOUS_FETCH_TIME,
                    NIGHTLY_FETCH_TIME,
                    NIGHTLY_FETCH_TIME + timedelta(1),
                ]
            ),
        )
        for _ in range(200)
    ]
    versions_df = make_df(
        spark,
        CURRENT_BARS.schema,
        [*make_bar_histories("ABCDEF", 25), *edge_case_rows, *edge_case_rows[:40]],
    )
    actual_df = features.build_features_as_of(versions_df, cutoff, _WINDOW_SIZE)
    expected_df = build_expected_as_of_features(versions_df, cutoff)
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows_equal(actual_df, expected_df)


def test_empty_input_produces_no_features(spark):
    assert (
        collect_sorted_tuples(
            features.build_features_as_of(
                make_df(spark, CURRENT_BARS.schema, []), NIGHTLY_FETCH_TIME
            )
        )
        == []
    )


def test_comparison_requires_no_shuffle(spark):
    versions_df = make_df(spark, CURRENT_BARS.schema, make_bar_histories("ABC", 5))
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_physical_plan(
            features.build_features_as_of(versions_df, NIGHTLY_FETCH_TIME)
        )
    assert "Exchange hashpartitioning" not in plan


def test_only_revised_tickers_are_computed_twice(spark, monkeypatch):
    tickers_per_call = []

    def spy_with_own_features(closes, window):
        tickers_per_call.append(
            {ticker for (ticker,) in collect_sorted_tuples(closes, "ticker")}
        )
        return with_own_features(closes, window)

    monkeypatch.setattr(features, "with_own_features", spy_with_own_features)
    tickers = ["REFETCHED", "CORRECTED", "FILLED", "CONTINUED"]
    rows = make_bar_histories(tickers, 5)
    rows += [
        make_bar_version(*rows[0][:4], 99),
        make_bar_version("eua", "CORRECTED", day(8), 1.0, 99),
        make_bar_version("eua", "FILLED", day(3), 1.0, 99),
        make_bar_version("eua", "CONTINUED", day(9), 1.0, 99),
    ]
    features.build_features_as_of(
        make_df(spark, CURRENT_BARS.schema, rows), NIGHTLY_FETCH_TIME
    )
    assert tickers_per_call == [set(tickers), {"CORRECTED", "FILLED"}]

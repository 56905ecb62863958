"""Returns, z-scores, clipping and sketches."""

import math
import random
from fractions import Fraction
from statistics import mean, pstdev, pvariance

import pytest

from oddtape.operators import clipping, peers, series, sketches
from oddtape.operators.features import build_features, filter_scorable
from oddtape.queries import features as queries
from oddtape.queries import features_sql
from oddtape.settings import FEATURES
from tests import brute_force
from tests.made_up import generate_random_walk
from tests.support import (
    CLOSES_SCHEMA,
    RETURNS_SCHEMA,
    assert_rows_equal,
    day,
    make_df,
    group_records,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)


def make_closes_df(spark, *price_histories):
    rows = [
        (
            "eua",
            f"T{ticker_index}",
            day(3 * bar_index),
            close if close is None else float(close),
        )
        for ticker_index, history in enumerate(price_histories)
        for bar_index, close in enumerate(history)
    ]
    return make_df(spark, CLOSES_SCHEMA, rows)


def make_returns_df(spark, *returns_by_day):
    rows = [
        ("eua", f"T{ticker_index:05d}", day(day_offset), value)
        for day_offset, returns in enumerate(returns_by_day)
        for ticker_index, value in enumerate(returns)
    ]
    return make_df(spark, RETURNS_SCHEMA, rows)


def test_trailing_window_is_full_at_sixteenth_bar(spark):
    features_df = series.with_own_features(
        make_closes_df(spark, [100, 101] * 7 + [100, 110, 99])
    )
    rows = collect_sorted_tuples(
        features_df, "date", "daily_variation_pct", "rolling_observation", "self_zscore"
    )
    assert [row[1:] for row in rows[:5] + rows[14:]] == [
        (None, 0, None),
        (1.0, 0, None),
        (-0.99, 1, None),
        (1.0, 2, 0.71),
        (-0.99, 3, -1.15),
        (-0.99, 13, -1.04),
        (10.0, 14, 9.68),
        (-10.0, 14, -3.71),
    ]


def test_peer_zscores_exclude_own_return(spark):
    cases = {
        (1, 2, 3, 10): [-1.12, -0.69, -0.33, 9.8],
        (1, 2, 4, None): [-2.0, -0.33, 5.0, None],
        (0.3, 0.3, 0.3, 5): [-0.71, -0.71, -0.71, None],
        (1, 2): [None, None],
        (1,): [None],
    }
    rows = collect_sorted_tuples(
        peers.with_peer_zscore(make_returns_df(spark, *cases)).drop("market")
    )
    sorted_rows = sorted(rows, key=lambda row: (row[1], row[0]))
    assert [row[-1] for row in sorted_rows] == [
        z for zscores in cases.values() for z in zscores
    ]


def test_identical_peers_have_zero_variance_regardless_of_own_return(spark):
    returns_by_day = [
        (own_return, 0.1, 0.1, 0.1)
        for own_return in (5.0, 999_900.01, 9e9, 1e15, 1e100)
    ]
    stats_df = peers.with_peer_stats(make_returns_df(spark, *returns_by_day)).filter(
        "ticker = 'T00000'"
    )
    actual = collect_sorted_tuples(
        stats_df, "peer_mean", "peer_variance", "daily_market_zscore"
    )
    assert actual == [(0.1, 0, None)] * 5


@pytest.mark.parametrize("step", [1, -1], ids=["forwards", "backwards"])
def test_peer_stats_keep_precision_with_extreme_returns(spark, step):
    returns_by_day = [
        (1e202, 1, 2, 3),
        (1e20, 1e11, 1, 2, 3),
        (1, 2e10, 2e10 + 1, 2e10 + 3),
        (1e20, 10_000_000_000.01, -1e20, -10_000_000_000.01),
        (1e30, -1e30, 1e20, 1, -1, None),
        (
            9.99999999999998e20,
            9.99999999999999e20,
            1e21,
            1.00000000000001e21,
            1.00000000000004e21,
        ),
        (1.7e308, 1.7e308, 1e307, 5),
    ]
    returns_df = make_returns_df(spark, *(values[::step] for values in returns_by_day))
    stats = collect_records(
        peers.with_peer_stats(returns_df.filter("daily_variation_pct IS NOT NULL"))
    )
    for row in stats:
        peer_returns = [
            Fraction(str(v))
            for v in returns_by_day[(row["date"] - day(0)).days]
            if v is not None
        ]
        peer_returns.remove(Fraction(str(row["daily_variation_pct"])))
        assert row["peer_mean"] == pytest.approx(
            float(mean(peer_returns)), rel=1e-13, abs=0
        )
        assert row["peer_stddev"] == pytest.approx(
            pstdev(peer_returns), rel=1e-13, abs=0
        )
        expected = brute_force.zscore(
            row["daily_variation_pct"], peer_returns, pvariance
        )
        assert row["daily_market_zscore"] == pytest.approx(expected, rel=1e-13)
    zscores = {
        (r["date"], r["daily_variation_pct"]): r["daily_market_zscore"] for r in stats
    }
    assert [zscores[day(0), 2], zscores[day(1), 1e20]] == [-0.71, 2309401076.23]
    sums = [
        row[1]
        for row in collect_sorted_tuples(
            peers.market_day_moments(returns_df), "date", "return_sum"
        )
    ]
    assert sums[2:] == [6e10 + 5, 0, 1e20, 5.000000000000047e21, math.inf]


def test_offsetting_returns_sum_to_exactly_zero(spark):
    moments_df = peers.market_day_moments(
        make_returns_df(spark, (0.1, 0.2, -0.3, None), (None,))
    )
    assert [row[2:] for row in collect_sorted_tuples(moments_df)] == [
        (4, 3, 0.0, 0.14),
        (1, 0, None, None),
    ]


def test_features_match_reference_on_edge_cases(spark, odd_source):
    expected = brute_force.features(collect_records(queries.closes(spark, odd_source)))
    assert_rows_equal(queries.build_stock_features(spark, odd_source), expected)


@pytest.mark.parametrize("window", [2, 14])
def test_features_match_reference_on_extreme_and_tied_prices(spark, window):
    rng = random.Random(3)
    closes_df = make_closes_df(
        spark,
        [1, 1e4, 1e8, 1e12, 1e16, 1e20, 1, 2, 3, 5, 4] + generate_random_walk(rng, 30),
        [5, math.nan, 5, 6, math.inf, 7, 0, 3, -3, 4, 1e-300, 1e300, 2, 1e-12, 3]
        + generate_random_walk(rng, 30),
        [3, 4, 1e-200, 1, 2] + generate_random_walk(rng, 30),
        *([rng.choice([8, 8.01, 10, 16, 20]) for _ in range(150)] for _ in range(3)),
    )
    assert_rows_equal(
        build_features(closes_df, window),
        brute_force.features(collect_records(closes_df), window),
    )


def test_null_close_makes_its_bar_and_next_fifteen_unscorable(spark):
    rng = random.Random(5)
    closes_with_null = generate_random_walk(rng, 40)
    closes_with_null[19] = None
    scorable_df = filter_scorable(
        build_features(
            make_closes_df(
                spark,
                closes_with_null,
                *(generate_random_walk(rng, 40) for _ in range(3)),
            )
        )
    )
    expected = [(day(3 * bar_index),) for bar_index in (*range(15, 19), *range(35, 40))]
    assert (
        collect_sorted_tuples(scorable_df.filter("ticker = 'T0'"), "date") == expected
    )


def test_clipping_matches_reference(spark):
    rng = random.Random(2)
    returns_by_day = [
        [1.0] * 9 + [900.0],
        [1.0] * 10 + [900.0],
        [0.1] * 30,
        [0.0] * 100 + [float(4**power) for power in range(1, 21)],
        [round(rng.gauss(0, 1) / (rng.random() + 1e-3), 2) for _ in range(2_000)],
        # These values are dense where buckets are wide, so clipping bounds fall inside buckets.
        [round(rng.gauss(50_000, 20), 2) for _ in range(3_000)],
        [1e200, 1.0001e200, *(round(rng.gauss(0, 2), 2) for _ in range(50))],
        [float(f"{rng.gauss(1e40, 1e36):.14e}") for _ in range(1_000)],
    ]
    expected = [
        {"market": "eua", "date": day(day_offset), **brute_force.clip(returns)}
        for day_offset, returns in enumerate(returns_by_day)
    ]
    assert_rows_equal(
        clipping.compute_clipped_baseline(
            make_returns_df(spark, *returns_by_day, [None])
        ),
        expected,
    )


def test_feature_quantiles_are_within_rank_error(spark, odd_source):
    rows = run_sql(odd_source, features_sql.MODEL_INPUT)
    rows_with_month = [{**row, "month": row["date"].replace(day=1)} for row in rows]
    rows_by_month = group_records(rows_with_month, "market", "month")
    estimates = collect_records(queries.approx_feature_quantiles(spark, odd_source))
    assert len(estimates) == len(rows_by_month) * len(FEATURES) * len(
        sketches.PROFILE_PERCENTS
    )
    for actual in estimates:
        values = [
            row[actual["feature"]]
            for row in rows_by_month[actual["market"], actual["month"]]
        ]
        quantile = actual["percentile"] / 100
        count = len(values)
        assert actual["row_count"] == count and actual["estimate"] in values
        assert (
            sum(value < actual["estimate"] for value in values)
            <= (quantile + 0.001) * count + 1
        )
        assert (
            sum(value <= actual["estimate"] for value in values)
            >= (quantile - 0.001) * count - 1
        )


def test_approx_ticker_counts_are_exact_at_low_cardinality(spark, odd_source):
    exact_sql = f"""
        SELECT market, coalesce(period, 'all') AS period, count(*) AS scored_rows,
               count(DISTINCT ticker) AS scored_tickers,
               count(DISTINCT ticker) FILTER ({features_sql.IS_UNUSUAL}) AS unusual_tickers
        FROM (SELECT *, strftime(date, '%Y-%m') AS period FROM {features_sql.SCORABLE})
        GROUP BY market, ROLLUP (period)"""
    actual_df = queries.approx_unusual_ticker_counts(spark, odd_source)
    assert_rows_equal(actual_df, run_sql(odd_source, exact_sql))


def test_approx_ticker_counts_are_within_three_percent_at_high_cardinality(spark):
    df = spark.range(300_000).selectExpr(
        "'eua' AS market",
        "string(id DIV 3) AS ticker",
        "date_add(DATE '2026-03-01', int(id % 20)) AS date",
        "IF(id < 30000, 3D, 0D) AS self_zscore",
        "-3D AS daily_market_zscore",
    )
    for counts in collect_records(
        sketches.estimate_distinct_tickers(sketches.daily_ticker_sketches(df))
    ):
        assert counts["scored_tickers"] == pytest.approx(100_000, rel=0.03)
        assert counts["unusual_tickers"] == pytest.approx(10_000, rel=0.03)

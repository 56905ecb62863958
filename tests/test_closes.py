"""Current closes reuse the shuffle by ticker, and hot tickers are pre-aggregated before it."""

import random
from datetime import timedelta

import pytest

from oddtape import tables
from oddtape.operators.versions import (
    CLOSE_VERSION_COLUMNS,
    get_current_bars,
    get_current_closes,
)
from oddtape.queries.features import multi_window_zscores
from tests.made_up import NIGHTLY_FETCH_TIME, make_bar_version
from tests.support import (
    assert_rows_equal,
    day,
    make_df,
    write_input_file,
    get_physical_plan,
    session_setting,
    collect_sorted_tuples,
)
from tests.test_probing import count_output_and_shuffled_rows


def make_single_version_bars(tickers, num_days: int) -> list[tuple]:
    return [
        make_bar_version("eua", ticker, day(n), 10.0 + n % 7, 1)
        for ticker in tickers
        for n in range(num_days)
    ]


@pytest.fixture
def fixed_plans(spark):
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        yield


@pytest.mark.parametrize("polls", [0, 5_000])
def test_bars_are_shuffled_once_regardless_of_poll_count(
    spark, tmp_path, fixed_plans, polls
):
    rows = make_single_version_bars([f"T{i}" for i in range(40)], 25)
    rows += [
        make_bar_version("eua", "T0", day(3), 9.0, 2 + poll) for poll in range(polls)
    ]
    write_input_file(tmp_path, tables.STOCK_BARS, rows)
    output_count, shuffled_count = count_output_and_shuffled_rows(
        multi_window_zscores(spark, str(tmp_path))
    )
    assert output_count == 1_000 and shuffled_count < 1_100


def test_heavily_duplicated_table_is_aggregated_in_one_scan(
    spark, tmp_path, fixed_plans
):
    write_input_file(
        tmp_path, tables.STOCK_BARS, make_single_version_bars("ABCD", 25) * 5
    )
    zscores_df = multi_window_zscores(spark, str(tmp_path))
    assert get_physical_plan(zscores_df).count("FileScan") == 1
    assert count_output_and_shuffled_rows(zscores_df) == (100, 200)


@pytest.mark.parametrize("per", [[], ["volume"]])
def test_regular_and_hot_tickers_are_deduplicated_identically(spark, per):
    rng = random.Random(5)
    tickers = ["A", "a", "", None, "POLLED"]
    # Synthetic edge cases: null keys, invalid prices, and versions tied on fetch time and ID.
    edge_cases = [
        make_bar_version(
            rng.choice(["eua", "brasil", None]),
            ticker,
            rng.choice([None, *map(day, range(-12, 3))]),
            rng.choice([None, 0.0, float("nan"), float("inf"), 5.0]),
            rng.choice([None, 1, 1]),
            rng.choice(
                [
                    None,
                    NIGHTLY_FETCH_TIME - timedelta(1),
                    NIGHTLY_FETCH_TIME,
                    NIGHTLY_FETCH_TIME,
                ]
            ),
            volume=rng.choice([None, 100]),
        )
        for ticker in tickers
        for _ in range(900 if ticker == "POLLED" else 50)
    ]
    rows = [*make_single_version_bars(tickers, 1_000), *edge_cases, *edge_cases[::5]]
    versions_df = make_df(spark, tables.CURRENT_BARS.schema, rows)
    actual_df = get_current_closes(versions_df, per)
    assert actual_df.columns == ["market", "ticker", "date", "close", *per]
    assert "Window" in get_physical_plan(
        actual_df
    ) and "partial_max" in get_physical_plan(actual_df)
    expected_df = get_current_bars(
        versions_df.select(*CLOSE_VERSION_COLUMNS, *per), per
    )
    assert_rows_equal(actual_df, expected_df.select(actual_df.columns))


def test_empty_input_returns_no_closes(spark):
    assert (
        collect_sorted_tuples(
            get_current_closes(make_df(spark, tables.CURRENT_BARS.schema, []))
        )
        == []
    )

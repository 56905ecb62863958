"""Tests that incremental feature updates look up changed keys without redundant table scans."""

import random
from datetime import timedelta

import pytest

from oddtape import tables
from oddtape.execution import sizing
from oddtape.execution.scratch import checkpoint
from oddtape.operators.features import build_features
from oddtape.operators.versions import upsert_closes
from oddtape.queries import features, features_sql
from oddtape.sources.inputs import read_versions
from tests.made_up import NIGHTLY_FETCH_TIME, make_bar_version, generate_random_walk
from tests.support import (
    assert_rows_equal,
    day,
    write_input_file,
    get_physical_plan,
    run_sql,
    session_setting,
)

_NEXT_FETCH_TIME = NIGHTLY_FETCH_TIME + timedelta(1)


def write_bars_and_updates(source, updates, extra_bars=()) -> str:
    """Write synthetic history for four tickers and the `updates`, and return the source path."""
    rng = random.Random(6)
    base_bars = [
        make_bar_version("eua", ticker, day(day_offset), close, 1)
        for ticker in "ABCD"
        for day_offset, close in enumerate(generate_random_walk(rng, 28))
    ]
    write_input_file(source, tables.STOCK_BARS, [*base_bars, *extra_bars])
    write_input_file(source, tables.BAR_UPDATES, updates)
    return str(source)


def test_changes_above_broadcast_limit_do_not_add_scans(spark, tmp_path, monkeypatch):
    source = write_bars_and_updates(
        tmp_path, [make_bar_version("eua", "A", day(5), 1.0, 2, _NEXT_FETCH_TIME)]
    )
    scan_counts = []

    def count_scans(df) -> int:
        return get_physical_plan(df).count("/gold/stock_features/")

    def checkpoint_spy(df):
        scan_counts.append(count_scans(df))
        return checkpoint(df)

    monkeypatch.setattr(sizing, "checkpoint", checkpoint_spy)
    with (
        session_setting(spark, sizing.BROADCAST_ROWS_SETTING, "10"),
        session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"),
    ):
        updated_df = features.incremental_features(spark, source)
        # One scan each for the ticker's history, the daily totals and the peer z-scores.
        assert [count for count in scan_counts if count] == [1, 1, 1]
        assert count_scans(updated_df) == 2
    assert_rows_equal(updated_df, run_sql(source, features_sql.UPDATED_FEATURES))


@pytest.mark.parametrize("limit", ["3", "1000"])
def test_edge_case_updates_match_full_rebuild(spark, tmp_path, limit):
    # Synthetic edge cases: extreme prices, a market losing its only bar, null keys and duplicates.
    extra_bars = [
        make_bar_version("eua", "A", day(4), 1e200, 2),
        make_bar_version("eua", "B", day(9), 1e9, 2),
        make_bar_version("brasil", "LONE", day(3), 5.0, 2),
        make_bar_version("eua", None, day(4), 5.0, 2),
        make_bar_version("eua", None, day(5), 6.0, 2),
    ]
    updates = [
        make_bar_version("eua", "A", day(4), 50.0, 3, _NEXT_FETCH_TIME),
        make_bar_version("eua", "B", day(9), 50.0, 3, _NEXT_FETCH_TIME),
        make_bar_version("eua", "C", day(20), None, 3, _NEXT_FETCH_TIME),
        make_bar_version("eua", "C", None, 1.0, 3, _NEXT_FETCH_TIME),
        make_bar_version("eua", "D", day(7), 1.0, None, None),
        make_bar_version("eua", "D", day(28), 9.0, 3, _NEXT_FETCH_TIME),
        make_bar_version("eua", "LONE", day(3), 5.0, 3, _NEXT_FETCH_TIME),
    ]
    source = write_bars_and_updates(tmp_path, updates * 2, extra_bars * 2)
    with session_setting(spark, sizing.BROADCAST_ROWS_SETTING, limit):
        updated_df = features.incremental_features(spark, source)
    version_dfs = read_versions(spark, source), read_versions(
        spark, source, tables.BAR_UPDATES
    )
    rebuilt_df = build_features(upsert_closes(*version_dfs)).selectExpr(
        "*", "'same' AS change"
    )
    non_null_ticker_dfs = [
        df.filter("ticker IS NOT NULL").drop("change")
        for df in (updated_df, rebuilt_df)
    ]
    assert_rows_equal(*non_null_ticker_dfs)
    # Null join keys never match, so these rows are neither replaced nor marked as changed.
    original_df = features.build_stock_features(spark, source).selectExpr(
        "*", "'same' AS change"
    )
    null_ticker_dfs = [
        df.filter("ticker IS NULL")
        for df in (updated_df, original_df.unionByName(rebuilt_df))
    ]
    assert_rows_equal(null_ticker_dfs[0], null_ticker_dfs[1].distinct())


@pytest.mark.parametrize("refetches", [0, 1])
def test_noop_updates_leave_all_rows_unchanged(spark, tmp_path, refetches):
    bar = ("eua", "E", day(0), 5.0)
    source = write_bars_and_updates(
        tmp_path,
        [make_bar_version(*bar, 3, _NEXT_FETCH_TIME)] * refetches,
        [make_bar_version(*bar, 2)],
    )
    expected_df = features.build_stock_features(spark, source).selectExpr(
        "*", "'same' AS change"
    )
    assert_rows_equal(features.incremental_features(spark, source), expected_df)

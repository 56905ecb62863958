"""Tests for bar versioning and data quality checks."""

import math
from datetime import date, timedelta

import pytest

from oddtape import tables
from oddtape.operators import quality, versions
from oddtape.operators.retention import filter_within_lookback
from oddtape.queries import bars_sql
from oddtape.sources.inputs import read_versions
from tests.made_up import NIGHTLY_FETCH_TIME, make_bar_version
from tests.support import (
    CLOSES_SCHEMA,
    assert_rows_equal,
    day,
    make_df,
    run_sql,
    session_setting,
    collect_sorted_tuples,
)


def make_bar_versions_df(spark, rows):
    return make_df(spark, tables.CURRENT_BARS.schema, rows)


def test_selects_entire_latest_version_including_nulls(spark):
    later_fetch_time = NIGHTLY_FETCH_TIME + timedelta(microseconds=1)
    rows = [
        make_bar_version("eua", "A", day(0), 1.0, 9),
        make_bar_version("eua", "A", day(0), 2.0, 1, later_fetch_time),
    ]
    rows += [make_bar_version("brasil", "A", day(0), None, 2, later_fetch_time)] * 2
    rows += [make_bar_version("eua", "A", None, 1.0, 3)]
    current_df = versions.get_current_bars_with_counts(
        make_bar_versions_df(spark, rows)
    )
    assert collect_sorted_tuples(
        current_df, "market", "close", "bar_id", "version_count"
    ) == [("brasil", None, 2, 3)]


@pytest.mark.parametrize(("max_versions", "slices"), [(50, "60"), (1, "7")])
def test_revision_history_is_unchanged_when_skewed_keys_are_split(
    spark, odd_source, max_versions, slices
):
    with (
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        session_setting(spark, "spark.sql.shuffle.partitions", slices),
    ):
        history_df = versions.build_revision_history(
            read_versions(spark, odd_source), max_versions
        )
    assert_rows_equal(history_df, run_sql(odd_source, bars_sql.REVISION_HISTORY))


def test_status_reports_first_failed_rule(spark):
    price_fields = "open double, high double, low double, close double"
    schema = f"date date, {price_fields}, volume bigint, expected string"
    rows = [
        (None, -1.0, 1.0, 2.0, None, -1, "no_date"),
        (day(0), -1.0, 1.0, 2.0, None, -1, "no_close"),
        (day(0), None, 1.0, 2.0, 0.0, -1, "bad_price"),
        (day(0), math.nan, None, None, 1.0, 1, "bad_price"),
        (day(0), 1.0, math.inf, 1.0, 1.0, 1, "bad_price"),
        (day(0), None, 1.0, 2.0, 1.0, -1, "bad_range"),
        (day(0), None, None, 2.0, 1.0, -1, "bad_volume"),
        (day(0), None, None, None, 1.0, None, "ok"),
    ]
    validated_df = quality.with_status(make_df(spark, schema, rows))
    assert collect_sorted_tuples(validated_df.filter("status != expected")) == []


def test_stale_runs_end_at_price_change_or_null(spark):
    closes = [1.0] * 3 + [2.0] * 3 + [None] * 3 + [2.0] * 2 + [5.0] + [2.0] * 4
    bars_df = make_df(
        spark,
        CLOSES_SCHEMA,
        [("eua", "A", day(2 * i), close) for i, close in enumerate(closes)],
    )
    stale_runs_df = quality.find_stale_runs(bars_df, min_bars=3)
    assert collect_sorted_tuples(
        stale_runs_df, "start_date", "end_date", "bar_count", "ongoing"
    ) == [
        (day(0), day(4), 3, False),
        (day(6), day(10), 3, False),
        (day(24), day(30), 4, True),
    ]


def test_lookback_uses_calendar_months(spark):
    dates = [date(2025, 5, 31), date(2026, 2, 28), date(2026, 3, 1), date(2026, 6, 1)]
    rows = [
        (market, "A", bar_date, 1.0)
        for market in ("eua", "brasil", "EUA")
        for bar_date in dates
    ]
    filtered_df = filter_within_lookback(
        make_df(spark, CLOSES_SCHEMA, rows), date(2026, 5, 31)
    )
    assert collect_sorted_tuples(filtered_df, "market", "date") == [
        ("brasil", dates[2]),
        ("eua", dates[1]),
        ("eua", dates[2]),
    ]

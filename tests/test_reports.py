"""Tests that compare dashboard views with results computed in plain Python from the score table."""

from datetime import date
from itertools import groupby
from operator import itemgetter

import pytest

from oddtape import tables
from oddtape.operators import report
from oddtape.operators.report import ReportFilter
from oddtape.plans.dashboard import publish_report
from oddtape.queries import bars_sql, reports
from tests.support import (
    assert_rows_equal,
    index_by_ticker_day,
    day,
    make_df,
    group_records,
    project,
    run_sql,
    collect_sorted_tuples,
)

anomaly_sort_key = itemgetter("anomaly_score", "ticker", "date")


def filter_anomalies(rows):
    return [row for row in rows if row["anomaly_flag"] == -1]


@pytest.fixture(scope="module")
def bars(odd_source):
    return index_by_ticker_day(run_sql(odd_source, bars_sql.CURRENT_BARS))


@pytest.fixture(scope="module")
def rows(verdicts, bars):
    return [
        {**row, "today_close": bars[key]["close"]}
        for key, row in index_by_ticker_day(verdicts).items()
    ]


def test_report_table(spark, odd_source, rows):
    assert_rows_equal(reports.anomaly_report(spark, odd_source), rows)


def test_summary(spark, odd_source, rows):
    expected = {"total_anomalies": len(filter_anomalies(rows))}
    for market, group_rows in group_records(rows, "market").items():
        expected |= {
            f"{market}_anomalies": len(filter_anomalies(group_rows)),
            f"{market}_rows": len(group_rows),
        }
    assert_rows_equal(reports.anomaly_summary(spark, odd_source), [expected])


def test_slice(spark, odd_source, rows):
    by_ticker = group_records(group_records(rows, "market")["eua"], "ticker")
    assert len(by_ticker) > 10
    expected = [
        row
        for ticker in sorted(by_ticker)[:10]
        for row in by_ticker[ticker]
        if date(2026, 4, 1) <= row["date"] <= date(2026, 6, 30)
    ]
    assert_rows_equal(reports.report_slice(spark, odd_source), expected)


def test_markers(spark, odd_source, rows):
    expected = project(
        filter_anomalies(group_records(rows, "market")["brasil"]),
        tables.REPORT_MARKERS.columns,
    )
    assert_rows_equal(reports.anomaly_markers(spark, odd_source), expected)


def test_ranking(spark, odd_source, rows):
    expected = [
        {**row, "position": position}
        for group_rows in group_records(filter_anomalies(rows), "market").values()
        for position, row in enumerate(sorted(group_rows, key=anomaly_sort_key), 1)
    ]
    actual_df = reports.ranked_anomalies(spark, odd_source)
    assert_rows_equal(actual_df, project(expected, tables.REPORT_RANKING.columns))


def test_rate_by_ticker(spark, odd_source, rows):
    expected = [
        {
            "market": market,
            "ticker": ticker,
            "scored_days": len(group_rows),
            "anomaly_days": len(filter_anomalies(group_rows)),
            "anomaly_rate": len(filter_anomalies(group_rows)) / len(group_rows),
            "lowest_score": min(group_rows, key=anomaly_sort_key)["anomaly_score"],
            "lowest_score_date": min(group_rows, key=anomaly_sort_key)["date"],
            "last_anomaly_date": max(
                (row["date"] for row in filter_anomalies(group_rows)), default=None
            ),
        }
        for (market, ticker), group_rows in group_records(
            rows, "market", "ticker"
        ).items()
    ]
    assert_rows_equal(reports.anomaly_rate_by_ticker(spark, odd_source), expected)


def test_rate_by_month(spark, odd_source, rows):
    rows_with_month = [{**row, "month": row["date"].replace(day=1)} for row in rows]
    expected = [
        {
            "market": market,
            "month": month,
            "scored_rows": len(group_rows),
            "scored_tickers": len(group_records(group_rows, "ticker")),
            "anomalies": len(filter_anomalies(group_rows)),
            "anomalous_tickers": len(
                group_records(filter_anomalies(group_rows), "ticker")
            ),
            "rises": sum(
                row["daily_variation_pct"] > 0 for row in filter_anomalies(group_rows)
            ),
            "falls": sum(
                row["daily_variation_pct"] < 0 for row in filter_anomalies(group_rows)
            ),
            "anomaly_rate": len(filter_anomalies(group_rows)) / len(group_rows),
        }
        for (market, month), group_rows in group_records(
            rows_with_month, "market", "month"
        ).items()
    ]
    assert_rows_equal(reports.anomaly_rate_by_month(spark, odd_source), expected)


def test_episodes(spark, odd_source, rows, bars):
    anomalies = index_by_ticker_day(filter_anomalies(rows))
    expected = []
    for (ticker, is_flagged), keys in groupby(
        sorted(bars), lambda key: (key[0], key in anomalies)
    ):
        if is_flagged:
            episode_rows = [anomalies[key] for key in keys]
            expected.append(
                {
                    "market": episode_rows[0]["market"],
                    "ticker": ticker,
                    "start_date": episode_rows[0]["date"],
                    "end_date": episode_rows[-1]["date"],
                    "bar_count": len(episode_rows),
                    "lowest_score": min(episode_rows, key=anomaly_sort_key)[
                        "anomaly_score"
                    ],
                    "peak_date": min(episode_rows, key=anomaly_sort_key)["date"],
                }
            )
    assert_rows_equal(reports.anomaly_episodes(spark, odd_source), expected)


def test_episodes_split_on_unscored_bars_but_not_calendar_gaps(spark):
    schema = "market string, date date, bar_number int, anomaly_score double"
    scores = [
        ("brasil", day(0), 1, -0.1),
        ("eua", day(9), 2, -0.1),
        ("eua", day(11), 4, -0.3),
    ]
    anomalies_df = make_df(spark, schema, scores).selectExpr(
        "*", "'A' AS ticker", "-1 AS anomaly_flag"
    )
    assert collect_sorted_tuples(report.group_into_episodes(anomalies_df)) == [
        ("brasil", "A", day(0), day(9), 2, -0.1, day(0)),
        ("eua", "A", day(11), day(11), 1, -0.3, day(11)),
    ]


def test_report_filter_applies_to_all_views_except_summary_and_options(
    spark, warehouse
):
    scores = [
        ("brasil", "AAAA3", day(0), 1.0, 1.0, 1.0, 1, 0.10),
        ("eua", "AAA", day(1), 1.0, 1.0, 1.0, -1, -0.02),
        ("eua", "BB-B", day(2), 1.0, 1.0, 1.0, -1, -0.08),
        ("eua", "AAA", day(3), 1.0, 1.0, 1.0, -1, -0.05),
    ]
    features = [
        (*row[:3], 5.0, 1.0, 1.0, 14, 1.0) for row in [*scores, ("eua", "NEW", day(9))]
    ]
    warehouse.replace(tables.SCORES, make_df(spark, tables.SCORES.schema, scores))
    warehouse.replace(
        tables.STOCK_FEATURES, make_df(spark, tables.STOCK_FEATURES.schema, features)
    )

    report_df = publish_report(
        warehouse, ReportFilter("eua", ["AAA", "BB-B", "AAA"], day(1), day(2))
    )

    assert collect_sorted_tuples(warehouse.read(tables.REPORT_SUMMARY)) == [
        (3, 0, 3, 1, 3)
    ]
    assert collect_sorted_tuples(warehouse.read(tables.REPORT_OPTIONS)) == [
        ("brasil", "AAAA3", 1, 1, day(0), day(3)),
        ("eua", "AAA", 2, 1, day(0), day(3)),
        ("eua", "BB-B", 2, 2, day(0), day(3)),
    ]
    ranking_df = warehouse.read(tables.REPORT_RANKING)
    assert collect_sorted_tuples(ranking_df, "position", "ticker") == [
        (1, "BB-B"),
        (2, "AAA"),
    ]
    for view in (tables.REPORT_SERIES, tables.REPORT_MARKERS):
        assert collect_sorted_tuples(warehouse.read(view), "date") == [
            (day(1),),
            (day(2),),
        ]
    assert collect_sorted_tuples(report.select(report_df), "ticker") == [("AAAA3",)]
    assert report.select(report_df, ReportFilter("eua", [])).isEmpty()

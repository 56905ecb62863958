"""Tests that incremental and streaming jobs produce the same tables after a failure and restart."""

import random
from datetime import datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from oddtape import tables
from oddtape.execution.sizing import BROADCAST_ROWS_SETTING
from oddtape.plans import gold
from oddtape.queries import bars_sql, conform_sql, features_sql, streams_sql
from oddtape.sources.inputs import get_input_path, read_versions
from oddtape.streaming import alerts, bars, feeds
from oddtape.streaming.landing import read_landing_stream
from tests import brute_force, made_up
from tests.made_up import NIGHTLY_FETCH_TIME, make_json_payload, make_bar_version
from tests.support import (
    assert_rows_equal,
    day,
    fail_once,
    make_df,
    write_input_file,
    project,
    collect_records,
    run_sql,
    session_setting,
    collect_sorted_tuples,
)


def run_until_caught_up(job, warehouse, source, *input_tables):
    streams = [
        read_landing_stream(warehouse.spark, get_input_path(source, table), table)
        for table in input_tables
    ]
    job(*streams, warehouse).awaitTermination()


def fail_next_merge(warehouse, failing_table):
    warehouse.merge = fail_once(
        warehouse.merge, lambda table, _: table == failing_table
    )


def delete_last_commit(tmp_path):
    """Force Spark to replay the last micro-batch, simulating a crash just before its commit."""
    (commits_dir,) = tmp_path.glob("warehouse/streams/*/commits")
    last_commit = max(
        path.name for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (last_commit, f".{last_commit}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_failed_feature_update_completes_on_retry_without_broadcasts(
    spark, odd_source, warehouse
):
    gold.store_bars_and_features(warehouse, read_versions(spark, odd_source))
    updates_df = read_versions(spark, odd_source, tables.BAR_UPDATES)
    fail_next_merge(warehouse, tables.STOCK_FEATURES)
    with pytest.raises(OSError):
        gold.update_features(warehouse, updates_df)
    with session_setting(spark, BROADCAST_ROWS_SETTING, "0"):
        assert gold.update_features(warehouse, updates_df).count > 0
    for _ in range(2):
        assert gold.update_features(warehouse, updates_df).count == 0
    for table, sql in {
        tables.STOCK_FEATURES: features_sql.UPDATED_FEATURES,
        tables.CURRENT_BARS: bars_sql.UPSERTED_BARS,
    }.items():
        assert_rows_equal(
            warehouse.read(table), project(run_sql(odd_source, sql), table.columns)
        )


@pytest.mark.parametrize("window", [2, 14])
def test_feature_update_lookback_spans_long_date_gaps(spark, warehouse, window):
    rng, ids = random.Random(window), count()

    def make_batch_df(size):
        day_offsets = [
            *range(20),
            *range(200, 205),
            *range(400, 1_000, 30),
            *range(1_000, 1_010),
        ]
        rows = [
            make_bar_version(
                rng.choice("xxxy"),
                rng.choice("ABCDEFG"),
                day(rng.choice(day_offsets)),
                c,
                next(ids),
            )
            for c in rng.choices(
                [None, 0.0, *made_up.generate_random_walk(rng, 40)], k=size
            )
        ]
        return make_df(spark, tables.CURRENT_BARS.schema, rows)

    gold.store_bars_and_features(warehouse, make_batch_df(500), window)
    gold.update_features(warehouse, make_batch_df(12), window)
    expected = brute_force.features(
        collect_records(warehouse.read(tables.CURRENT_BARS)), window
    )
    assert_rows_equal(warehouse.read(tables.STOCK_FEATURES), expected)


@pytest.mark.parametrize(
    ("job", "broken", "result", "sql"),
    [
        (
            bars.maintain_current_bars,
            *[tables.CURRENT_BARS] * 2,
            bars_sql.LATEST_VERSIONS,
        ),
        (
            bars.maintain_self_zscores,
            *[tables.LIVE_ZSCORES] * 2,
            streams_sql.SELF_ZSCORES_SQL,
        ),
        (
            feeds.monitor_deliveries,
            *[tables.LIVE_DELIVERIES] * 2,
            streams_sql.HOURLY_DELIVERIES_SQL,
        ),
        (
            bars.maintain_market_day_moments,
            tables.LIVE_RETURNS,
            tables.LIVE_MOMENTS,
            features_sql.MARKET_DAY_MOMENTS,
        ),
    ],
    ids=["bars", "zscores", "monitor", "moments"],
)
def test_stream_resumes_after_batch_failure(
    warehouse, tmp_path, job, broken, result, sql
):
    first_batch, second_batch = made_up.make_edge_case_versions()
    write_input_file(tmp_path, tables.STOCK_BARS, first_batch)
    run_until_caught_up(job, warehouse, tmp_path, tables.STOCK_BARS)
    write_input_file(tmp_path, tables.STOCK_BARS, second_batch)
    fail_next_merge(warehouse, broken)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run_until_caught_up(job, warehouse, tmp_path, tables.STOCK_BARS)
    run_until_caught_up(job, warehouse, tmp_path, tables.STOCK_BARS)
    expected = run_sql(tmp_path, sql)
    assert_rows_equal(warehouse.read(result).select(*expected[0]), expected)


def test_response_log_deduplicates_responses_and_quarantines_failures(
    warehouse, tmp_path
):
    valid_responses = [
        (
            response_id,
            "A",
            NIGHTLY_FETCH_TIME,
            200,
            make_json_payload([{"close": 1}] * 2),
        )
        for response_id in (1, 2)
    ]
    failed_response = (3, "B", NIGHTLY_FETCH_TIME, None, None)
    for batch in (
        [valid_responses[0], valid_responses[0], failed_response],
        [failed_response, *valid_responses],
    ):
        write_input_file(tmp_path, tables.FEED_RESPONSES, batch)
        run_until_caught_up(
            feeds.log_responses, warehouse, tmp_path, tables.FEED_RESPONSES
        )
        delete_last_commit(tmp_path)
    logged_bars = collect_sorted_tuples(
        feeds.read_logged_bars(warehouse), "response_id", "index"
    )
    assert logged_bars == [(1, 0), (1, 1), (2, 0), (2, 1)]
    assert collect_sorted_tuples(feeds.read_rejected_responses(warehouse)) == [
        (3, "B", NIGHTLY_FETCH_TIME, "no_payload")
    ]


def test_silver_log_keeps_duplicate_rows_and_is_idempotent_on_replay(
    warehouse, tmp_path
):
    timestamps_by_table = {
        tables.SOURCE_JSON_BARS: None,
        tables.SOURCE_WIDE_BARS: datetime(2026, 3, 2),
    }
    for _ in range(2):
        for table, timestamp in timestamps_by_table.items():
            write_input_file(
                tmp_path, table, [(0, timestamp, 1.0, 1.0, 1.0, None, 5, None, "A")]
            )
        run_until_caught_up(
            feeds.log_conformed_bars, warehouse, tmp_path, *timestamps_by_table
        )
        delete_last_commit(tmp_path)
    assert_rows_equal(
        feeds.read_conformed_bars(warehouse),
        run_sql(tmp_path, conform_sql.CONFORMED_BARS),
    )


def test_alerts_are_raised_and_cleared(spark, odd_source, warehouse, tmp_path):
    gold.store_bars_and_features(warehouse, read_versions(spark, odd_source))
    gold.detect_anomalies(warehouse)
    last_closes = {
        ticker: close
        for market, ticker, _, close in collect_sorted_tuples(
            warehouse.read(tables.CURRENT_BARS), "market", "ticker", "date", "close"
        )
        if market == "eua"
    }

    def ingest_updates(hour, price_factors):
        fetched_at = NIGHTLY_FETCH_TIME + timedelta(days=300, hours=hour)
        rows = [
            make_bar_version(
                "eua",
                ticker,
                day(120),
                factor and last_closes[ticker] * factor,
                hour,
                fetched_at,
            )
            for ticker, factor in price_factors.items()
        ]
        write_input_file(tmp_path, tables.BAR_UPDATES, rows)
        return restart_and_collect_flags()

    def restart_and_collect_flags():
        run_until_caught_up(
            alerts.maintain_alerts, warehouse, tmp_path, tables.BAR_UPDATES
        )
        scores_df = warehouse.read(tables.LIVE_SCORES)
        assert_rows_equal(
            warehouse.read(tables.LIVE_ALERTS), scores_df.filter("anomaly_flag = -1")
        )
        return dict(collect_sorted_tuples(scores_df, "ticker", "anomaly_flag"))

    normal_factors = {"C_C": 1.01, "": 0.99, "FUND": 1.002}
    flags = ingest_updates(1, {"AAA": 3.0, "aaa": 0.2, **normal_factors})
    assert {ticker for ticker, flag in flags.items() if flag == -1} == {"AAA", "aaa"}

    fail_next_merge(warehouse, tables.LIVE_SCORES)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        ingest_updates(2, {"AAA": 1.001, "aaa": None})
    assert restart_and_collect_flags() == dict.fromkeys(["AAA", *normal_factors], 1)

    gold.detect_anomalies(warehouse)
    assert restart_and_collect_flags() == {}

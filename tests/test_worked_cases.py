"""Small test cases with hand-computed results, covering ties, nulls and boundary values."""

import math
from datetime import datetime, time, timedelta

from oddtape import tables
from oddtape.operators import features, quality, screens, series, universe, versions
from oddtape.queries.streams import stream_fetch_monitor
from tests.made_up import NIGHTLY_FETCH_TIME, make_json_payload, make_bar_version
from tests.support import (
    CLOSES_SCHEMA,
    RETURNS_SCHEMA,
    day,
    make_df,
    write_input_file,
    collect_sorted_tuples,
)

_SCORED_SCHEMA = f"{RETURNS_SCHEMA}, self_zscore double, daily_market_zscore double"


def make_timestamp(day_offset, hour=21, minute=0):
    return datetime.combine(day(day_offset), time(hour, minute))


def make_closes_df(spark, **closes_by_ticker):
    """Build daily bars from day 0, given a list of closes or (close, adjusted close) pairs per ticker."""
    rows = [
        (
            "eua",
            ticker,
            day(offset),
            *(value if isinstance(value, tuple) else (value, None)),
        )
        for ticker, closes in closes_by_ticker.items()
        for offset, value in enumerate(closes)
    ]
    return make_df(spark, f"{CLOSES_SCHEMA}, adjusted_close double", rows)


def make_scored_df(spark, *rows):
    """Build scored returns from (ticker, day offset, return, self z-score, market z-score) tuples."""
    return make_df(
        spark,
        _SCORED_SCHEMA,
        [("eua", ticker, day(offset), *rest) for ticker, offset, *rest in rows],
    )


def make_bar_versions_df(spark, *rows):
    """Build bar versions from (ticker, day offset or None, close, bar_id, fetched_at) tuples."""
    dated_rows = [
        (ticker, None if offset is None else day(offset), *rest)
        for ticker, offset, *rest in rows
    ]
    return make_df(
        spark,
        tables.CURRENT_BARS.schema,
        [make_bar_version("eua", *row) for row in dated_rows],
    )


def test_price_spikes(spark):
    bars_df = make_closes_df(
        spark,
        EXACT=[10, 50, 10, 2, 10],
        SHORT=[10, 49.99, 10],
        GAPS=[10, None, 0, 100, math.inf, 20],
        LASTS=[10, 100, 100],
        ENDS=[100, 1],
    )
    assert collect_sorted_tuples(quality.find_price_spikes(bars_df).drop("market")) == [
        ("EXACT", day(1), 10, 50, 10, "up"),
        ("EXACT", day(3), 10, 2, 10, "down"),
        ("GAPS", day(3), 10, 100, 20, "up"),
    ]


def test_masked_moves(spark):
    schema = "market string, date date, clipped_mean double, clipped_stddev double"
    baseline_df = make_df(spark, schema, [("eua", day(0), 1, 2), ("eua", day(1), 1, 0)])
    scored_df = make_scored_df(
        spark,
        ("AT_LIMIT", 0, 7, 3, 2.99),
        ("BELOW", 0, 6.98, 3, 1),
        ("ROUNDS_UP", 0, 6.99, 3, 1),
        ("FALLS", 0, -5, -3, -1),
        ("USUAL_FOR_IT", 0, 7, 2.99, 1),
        ("NOT_MASKED", 0, 9, 3, 3),
        ("NO_SPREAD", 1, 9, 3, 1),
    )
    actual = collect_sorted_tuples(
        screens.find_masked_moves(scored_df, baseline_df), "ticker", "clipped_zscore"
    )
    assert actual == [("AT_LIMIT", 3), ("FALLS", -3), ("ROUNDS_UP", 3)]


def test_split_adjusted_features(spark):
    bars_df = make_closes_df(
        spark, A=[(100, 50), (50, 50), (55, None), (66, 60)], B=[100, 101], C=[100, 103]
    )
    result_df = features.build_adjusted_features(bars_df).filter(
        f"date > DATE '{day(0)}'"
    )
    columns = (
        "today_close",
        "daily_variation_pct",
        "self_zscore",
        "daily_market_zscore",
    )
    assert collect_sorted_tuples(result_df, "ticker", *columns, "is_adjusted") == [
        ("A", 50, 0, None, -2, True),
        ("A", 55, 10, None, None, False),
        ("A", 66, 20, 2.12, None, False),
        ("B", 101, 1, None, -0.33, False),
        ("C", 103, 3, None, 5, False),
    ]


def test_suspected_splits(spark):
    bars_df = make_closes_df(
        spark,
        SPLIT=[(100, 50), (50, 50)],
        AT_TEN=[(100, 100), (110.1, 100.1)],
        AT_MINUS_TEN=[(100, 1), (90, 1)],
        BELOW=[(100, 1), (109.99, 1)],
        UNADJUSTED=[100, 50],
    )
    assert collect_sorted_tuples(
        quality.find_suspected_splits(bars_df).drop("market", "date")
    ) == [
        ("AT_MINUS_TEN", -10, 0, -10),
        ("AT_TEN", 10.1, 0.1, 10),
        ("SPLIT", -50, 0, -50),
    ]


def test_universe_coverage(spark):
    valid_payload = make_json_payload([{"close": 1}])
    later_fetch_time = NIGHTLY_FETCH_TIME + timedelta(hours=1)
    inputs = {
        tables.TICKER_LISTS: [
            (1, '{"brasil": ["A3", "B3"], "eua": ["A", "B"], "EUA": ["C"]}')
        ],
        tables.FEED_RESPONSES: [
            *[(1, "A3", NIGHTLY_FETCH_TIME, 200, valid_payload)] * 2,
            (2, "A3", NIGHTLY_FETCH_TIME, 500, valid_payload),
            (3, "A3", later_fetch_time, 200, None),
            (4, "B3", NIGHTLY_FETCH_TIME, 200, make_json_payload([])),
            (5, "a3", later_fetch_time, 200, valid_payload),
        ],
        tables.PANEL_DOWNLOADS: [
            (1, NIGHTLY_FETCH_TIME, "Date,Close_A,Open_A,Close_C\n2026-03-02,,,1"),
            (2, later_fetch_time, "Date,Close_A,Close_B\n"),
        ],
    }
    result_df = universe.compute_coverage(
        *(make_df(spark, table.schema, rows) for table, rows in inputs.items())
    )
    assert collect_sorted_tuples(result_df) == [
        ("brasil", "A3", "ok", 2, NIGHTLY_FETCH_TIME),
        ("brasil", "B3", "missing", 0, None),
        ("brasil", "a3", "unlisted", 1, later_fetch_time),
        ("eua", "A", "ok", 1, NIGHTLY_FETCH_TIME),
        ("eua", "B", "missing", 0, None),
        ("eua", "C", "unlisted", 1, NIGHTLY_FETCH_TIME),
    ]


def test_missing_trading_days(spark):
    # Day 4 is a holiday, and day 5 a Saturday.
    offsets_by_ticker = {
        "FULL": [0, 1, 2, 3, 7],
        "GAP": [0, 3, 5, 7],
        "SHORT_LIVED": [2, 3],
    }
    rows = [
        ("eua", ticker, day(offset), 1)
        for ticker in offsets_by_ticker
        for offset in offsets_by_ticker[ticker]
    ]
    rows += [
        ("eua", "GAP", day(2), None),
        ("brasil", "X3", day(0), 1),
        ("brasil", "X3", day(7), 1),
    ]
    result_df = quality.find_missing_trading_days(make_df(spark, CLOSES_SCHEMA, rows))
    assert collect_sorted_tuples(result_df) == [("eua", "GAP", day(0), day(3), 2)]


def test_bar_arrival_lag(spark):
    versions_df = make_bar_versions_df(
        spark,
        *[
            ("REFETCHED", 0, 5, 1, make_timestamp(0, 23, 59)),
            ("REFETCHED", 0, 5, 2, make_timestamp(4)),
        ],
        *[
            ("FILLED_IN", 0, None, 3, make_timestamp(1, 0)),
            ("FILLED_IN", 0, 5, 4, make_timestamp(2)),
        ],
        *[("EARLY", 3, None, 5, make_timestamp(2))] * 2,
        ("UNDATED", None, 5, 6, make_timestamp(9)),
    )
    assert collect_sorted_tuples(versions.compute_arrival_lag(versions_df)) == [
        ("eua", day(0), 2, 1, 1, 1, 4),
        ("eua", day(3), 1, 0, 0, -1, -1),
    ]


def test_bar_revision_history(spark):
    rows = [
        (None, 9, make_timestamp(0)),
        (None, 1, make_timestamp(1)),
        (5, 2, make_timestamp(2)),
        (5, 2, make_timestamp(2)),
        (None, 3, make_timestamp(2)),
    ]
    versions_df = make_bar_versions_df(
        spark, *(("A", 0, *row) for row in rows), ("A", None, 1, 4, make_timestamp(0))
    )
    columns = ("revision", "bar_id", "close", "valid_from", "valid_to")
    assert collect_sorted_tuples(
        versions.build_revision_history(versions_df), *columns
    ) == [
        (1, 9, None, make_timestamp(0), make_timestamp(2)),
        (2, 2, 5, make_timestamp(2), make_timestamp(2)),
        (3, 3, None, make_timestamp(2), None),
    ]


def test_features_as_of(spark):
    versions_df = make_bar_versions_df(
        spark,
        *[
            ("A", 0, 100, 1, make_timestamp(0)),
            ("A", 1, 110, 2, make_timestamp(1)),
            ("A", 1, 120, 3, make_timestamp(2)),
        ],
        *[
            ("B", 0, None, 4, make_timestamp(0)),
            ("B", 0, None, 5, make_timestamp(2)),
            ("C", 0, 1, 6, make_timestamp(2)),
        ],
    )
    columns = ("ticker", "today_close", "daily_variation_pct", "restated_since")
    assert collect_sorted_tuples(
        features.build_features_as_of(versions_df, make_timestamp(2)), *columns
    ) == [
        ("A", 100, None, False),
        ("A", 110, 10, True),
        ("B", None, None, False),
    ]


def test_multi_window_zscores(spark):
    rows = [
        ("eua", "A", day(9 * i), value)
        for i, value in enumerate([1, 3, 5, None, 5, 5, 7])
    ]
    result_df = series.with_trailing_windows(
        make_df(spark, RETURNS_SCHEMA, rows), [2, 4]
    )
    columns = ("observations_2", "zscore_2", "observations_4", "zscore_4")
    assert [row[1:] for row in collect_sorted_tuples(result_df, "date", *columns)] == [
        (0, None, 0, None),
        (1, None, 1, None),
        (2, 2.12, 2, 2.12),
        (2, None, 3, None),
        (1, None, 3, 1),
        (1, None, 3, 0.58),
        (2, None, 3, None),
    ]


def test_scoring_coverage(spark):
    bars_df = make_closes_df(
        spark,
        A=[100, 110, 99, 120, 90],
        B=[100, 100, 100, 110, None],
        C=[100, None, 100, 105, 100],
    ).drop("adjusted_close")
    other_market_df = make_df(spark, CLOSES_SCHEMA, [("EUA", "X", day(0), 1)])
    assert collect_sorted_tuples(
        features.compute_scoring_coverage(bars_df.union(other_market_df), window=2)
    ) == [
        ("EUA", "X", 1, 1, 0, 0, 0, 0, 0, 0, None),
        ("eua", "A", 5, 0, 3, 0, 0, 0, 1, 1, day(3)),
        ("eua", "B", 5, 0, 3, 0, 1, 1, 0, 0, None),
        ("eua", "C", 5, 0, 3, 2, 0, 0, 0, 0, None),
    ]


def test_unusual_moves(spark):
    scored_df = make_scored_df(
        spark,
        *[
            ("a", 0, 1, 3, 3),
            ("B", 1, 1, -3, 3),
            ("B", 0, 1, 3, -3),
            ("Z", 0, 1, -9, -3),
        ],
        *[
            ("OWN_BELOW", 0, 1, 2.99, 9),
            ("MARKET_BELOW", 0, 1, 9, -2.99),
            ("NULL", 0, 1, 9, None),
        ],
    )
    actual = collect_sorted_tuples(
        screens.find_unusual_moves(scored_df), "position", "ticker", "date"
    )
    assert actual == [
        (1, "Z", day(0)),
        (2, "B", day(0)),
        (3, "B", day(1)),
        (4, "a", day(0)),
    ]


def test_daily_top_movers(spark):
    scored_df = make_scored_df(
        spark,
        *[
            ("a", 0, 1, 0, 2),
            ("B", 0, -1, None, -2),
            ("C", 0, -4, 0, 2),
            ("D", 0, 0, 0, -2.01),
        ],
        *[("NULL", 1, 9, 9, None), ("ALONE", 1, 0, 0, 0)],
    ).selectExpr("*", "1D AS today_close")
    assert collect_sorted_tuples(
        screens.find_top_movers(scored_df, 3), "date", "position", "ticker"
    ) == [
        *[(day(0), 1, "D"), (day(0), 2, "C"), (day(0), 3, "B")],
        (day(1), 1, "ALONE"),
    ]


def test_market_stress_days(spark):
    scores_by_day = [
        [(14, 3), (14, 2.99)],
        [(14, -3), (14, 4), (14, 0)],
        [(14, -3), (14, -2.99), (13, 9)],
    ]
    scores_by_day.append([(14, None), (13, 9)])
    rows = [
        ("eua", day(offset), *row)
        for offset, scores in enumerate(scores_by_day)
        for row in scores
    ]
    schema = "market string, date date, rolling_observation bigint, self_zscore double"
    assert collect_sorted_tuples(
        screens.compute_daily_stress(make_df(spark, schema, rows))
    ) == [
        ("eua", day(0), 2, 1, 0, 0.5, 2),
        ("eua", day(1), 3, 1, 1, 2 / 3, 1),
        ("eua", day(2), 2, 0, 1, 0.5, 3),
    ]


def test_stream_fetch_monitor(spark, tmp_path):
    rows = [
        make_bar_version("eua", "A", day(1), 1, 1, make_timestamp(1, 9)),
        make_bar_version("eua", "A", day(0), None, 2, make_timestamp(1, 9, 59)),
        make_bar_version("eua", "A", None, 1, 3, make_timestamp(1, 10)),
        make_bar_version("EUA", "A", day(2), 1, 4, make_timestamp(1, 10)),
    ]
    write_input_file(tmp_path, tables.STOCK_BARS, rows + rows[:2])
    assert collect_sorted_tuples(stream_fetch_monitor(spark, str(tmp_path))) == [
        ("EUA", make_timestamp(1, 10), 1, 0, 0, 0),
        ("eua", make_timestamp(1, 9), 2, 1, 0, 1),
        ("eua", make_timestamp(1, 10), 1, 0, 1, 0),
    ]

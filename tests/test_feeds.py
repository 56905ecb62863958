"""Ticker lists and both raw feeds. All payloads are synthetic, many deliberately malformed."""

from datetime import date, datetime, timedelta

import pytest

from oddtape import tables
from oddtape.errors import EmptyTableError
from oddtape.execution.sizing import prepare_lookup_table, checkpoint_with_metrics
from oddtape.operators import json_feed, universe, wide_feed
from oddtape.plans import bronze
from oddtape.sources.inputs import read_ticker_lists
from tests.made_up import NIGHTLY_FETCH_TIME, to_epoch_seconds, make_json_payload
from tests.support import day, make_df, get_physical_plan, collect_sorted_tuples

LATER_FETCH_TIME = NIGHTLY_FETCH_TIME + timedelta(hours=1)
VALID_PAYLOAD = make_json_payload([{"date": to_epoch_seconds(day(0)), "close": 1}])


def make_ticker_lists_df(spark, *payloads):
    return make_df(spark, tables.TICKER_LISTS.schema, enumerate(payloads))


def make_responses_df(spark, rows):
    """Build a DataFrame of HTTP 200 responses from (id, ticker, fetched_at, payload) tuples."""
    return make_df(
        spark, tables.FEED_RESPONSES.schema, [(*row[:3], 200, row[3]) for row in rows]
    )


def make_downloads_df(spark, rows):
    return make_df(spark, tables.PANEL_DOWNLOADS.schema, rows)


def tickers(spark, *symbols):
    return make_df(spark, "ticker string", zip(symbols))


def test_universe_preserves_exact_text_and_ignores_malformed_lists(spark):
    well_formed = [
        '{"eua": ["A", "A", " a", "", null], "japão": ["A"]}',
        '{"eua": ["A"], "x": []}',
    ]
    malformed = [
        None,
        "",
        "{}",
        '{"eua": ["Z"',
        '["Z"]',
        '{"eua": "Z"}',
        "{'eua': ['Z']}",
    ]
    malformed += [
        '{"eua": ["Z", 5]}',
        '{"eua": ["Z"]} trailing',
        '{"eua": ["Z"], "x": 1}',
    ]
    assert collect_sorted_tuples(
        universe.build_universe(make_ticker_lists_df(spark, *well_formed, *malformed))
    ) == [
        ("eua", " a", 1, 1, False),
        ("eua", "A", 2, 3, True),
        ("japão", "A", 1, 1, True),
    ]


def test_reads_ticker_lists_from_plain_json_file(spark, tmp_path):
    (tmp_path / "symbols.json").write_text(
        '{\n  "eua": ["A", "B"],\n  "brasil": ["C3"]\n}\n'
    )
    ticker_lists_df = read_ticker_lists(spark, "unused", str(tmp_path / "symbols.json"))
    assert collect_sorted_tuples(
        universe.get_listed_tickers(ticker_lists_df, "eua")
    ) == [("A",), ("B",)]


def test_audit_classifies_each_failure_type(spark):
    cases = {
        "no_payload": [None, "", " \t\r\n"],
        "not_json": [
            "<html>",
            VALID_PAYLOAD[:-1],
            VALID_PAYLOAD + "]",
            VALID_PAYLOAD + VALID_PAYLOAD,
            f"{VALID_PAYLOAD},1",
            "\f",
            "[NaN]",
        ],
        "no_results": [
            "null",
            "7",
            f"[{VALID_PAYLOAD}]",
            '{"results": []}',
            VALID_PAYLOAD.replace("res", "Res"),
        ],
        "no_bars": [
            make_json_payload([]),
            make_json_payload({"0": 1}),
            make_json_payload("[1]"),
            '{"results":[0]}',
        ],
        "ok": [
            VALID_PAYLOAD,
            f"\n{VALID_PAYLOAD}\n",
            make_json_payload([None], 5),
            '{"a": 1, "a": 2, ' + VALID_PAYLOAD[1:],
        ],
    }
    expected = [(outcome, payload) for outcome in cases for payload in cases[outcome]]
    rows = [
        (response_id, "A", NIGHTLY_FETCH_TIME, payload)
        for response_id, (_, payload) in enumerate(expected)
    ]
    audit_df = json_feed.audit_responses(make_responses_df(spark, rows + rows))
    assert collect_sorted_tuples(audit_df, "response_id", "outcome") == list(
        enumerate(o for o, _ in expected)
    )


def test_audit_counts_bars_and_missing_closes(spark):
    bars = [
        {"date": to_epoch_seconds(day(3)), "close": "x"},
        {"date": to_epoch_seconds(day(1)), "close": None},
        {},
        4,
    ]
    responses_df = make_responses_df(
        spark,
        [
            (1, "A", NIGHTLY_FETCH_TIME, make_json_payload(bars)),
            (2, "B", NIGHTLY_FETCH_TIME, ""),
        ],
    )
    assert collect_sorted_tuples(json_feed.audit_responses(responses_df)) == [
        (1, "A", 200, "ok", 4, 3, day(1), day(3)),
        (2, "B", 200, "no_payload", 0, 0, None, None),
    ]


def test_invalid_numeric_field_is_null_without_affecting_other_fields(spark):
    bars = [
        {
            "date": 5,
            "open": 1,
            "high": 2,
            "low": 1e-7,
            "close": 24.610000610351562,
            "volume": 3e3,
        },
        {
            "date": "5",
            "open": "1",
            "high": True,
            "low": [1],
            "close": 2,
            "volume": 2**63,
        },
        {"date": 5.5, "Close": 2, "volume": 2**63 - 1, "adjustedClose": 1.5},
        None,
    ]
    responses_df = make_responses_df(
        spark, [(1, "A", NIGHTLY_FETCH_TIME, make_json_payload(bars, {"data": 1}))]
    )
    actual_df = json_feed.get_latest_bars(responses_df, tickers(spark, "A"))
    assert collect_sorted_tuples(actual_df, *tables.JSON_BARS.columns) == [
        ("A", 0, 5, 1, 2, 1e-7, 24.610000610351562, 3000, None),
        ("A", 1, None, None, None, None, 2, None, None),
        ("A", 2, None, None, None, None, None, 2**63 - 1, 1.5),
        ("A", 3, None, None, None, None, None, None, None),
    ]


def test_deduplicates_to_latest_usable_response(spark):
    payloads = {close: make_json_payload([{"close": close}]) for close in range(5)}
    rows = [
        (9, "A", NIGHTLY_FETCH_TIME, payloads[1]),
        (2, "A", LATER_FETCH_TIME, payloads[2]),
        (3, "A", LATER_FETCH_TIME, payloads[3]),
    ]
    rows += [
        rows[-1],
        (4, "A", LATER_FETCH_TIME, "{"),
        (5, "a", NIGHTLY_FETCH_TIME, payloads[4]),
    ]
    actual_df = json_feed.get_latest_bars(
        make_responses_df(spark, rows), tickers(spark, "A", "B")
    )
    assert collect_sorted_tuples(actual_df, "ticker", "close") == [("A", 3)]


def test_refetch_compares_last_two_distinct_responses(spark):
    def make_bar(day_offset, close, **extra_fields):
        return {
            "date": to_epoch_seconds(day(day_offset)),
            "close": close,
            **extra_fields,
        }

    old_payload = make_json_payload(
        [
            make_bar(0, 1),
            make_bar(1, None),
            make_bar(2, 9),
            make_bar(2, 3),
            make_bar(3, 4),
            {"close": 7},
        ]
    )
    new_payload = make_json_payload(
        [make_bar(1, None), make_bar(2, 3), make_bar(3, 4, volume=1), make_bar(4, None)]
    )
    rows = [
        (1, "A", NIGHTLY_FETCH_TIME, VALID_PAYLOAD),
        (2, "A", NIGHTLY_FETCH_TIME, old_payload),
    ]
    rows += [
        (0, "A", LATER_FETCH_TIME, new_payload),
        (7, "B", NIGHTLY_FETCH_TIME, old_payload),
    ] * 2
    assert collect_sorted_tuples(
        json_feed.diff_latest_responses(make_responses_df(spark, rows))
    ) == [
        ("A", day(0), "dropped", 1, None),
        ("A", day(3), "changed", 4, 4),
        ("A", day(4), "added", None, None),
    ]


PANEL_CSV = "\r\n".join(
    [
        "trade_day,volume_A,CLOSE_A,Close_A,Adj Close_A,Close_B_B,Dividends_C,note",
        "2026-03-02,1200.0,1.5,9,1.25,,1,x",
        "2026-03-02,12.5,n/a,9,,NaN,1,x",
        "2026-02-30,1,1,1,1,1,1,x",
        "",
        "2026-03-03,1,1",
        "",
    ]
)


def test_wide_files_unpivot_to_one_row_per_ticker_and_valid_line(spark):
    downloads = [
        (9, NIGHTLY_FETCH_TIME, "Date,Close_A,Open_D\n2026-01-05,7,8"),
        (1, LATER_FETCH_TIME, "Date,Close_A\n2026-01-06,7"),
        (2, LATER_FETCH_TIME, PANEL_CSV),
        (3, LATER_FETCH_TIME, "Date,Close_A,Close_D\n"),
    ]
    actual_df = wide_feed.latest_bars(
        make_downloads_df(spark, downloads), tickers(spark, "A", "B_B", "D", "day")
    )
    trade_date = datetime(2026, 3, 2)
    columns = ("ticker", "index", "date", "open", "close", "volume", "adjusted_close")
    assert collect_sorted_tuples(actual_df, *columns) == [
        ("A", 0, trade_date, None, 1.5, 1200, 1.25),
        ("A", 1, trade_date, None, None, None, None),
        ("B_B", 0, trade_date, None, None, None, None),
        ("B_B", 1, trade_date, None, None, None, None),
        ("D", 0, datetime(2026, 1, 5), 8, None, None, None),
    ]


def test_wide_audit(spark):
    payloads = [
        PANEL_CSV,
        None,
        "",
        "Quota used up.\n",
        "Date,Close_A",
        "Date\n2026-03-02\nx",
    ]
    downloads = [
        (download_id, NIGHTLY_FETCH_TIME, payload)
        for download_id, payload in enumerate(payloads)
    ]
    assert collect_sorted_tuples(
        wide_feed.audit_downloads(make_downloads_df(spark, downloads))
    ) == [
        (0, 3, 2, 2, False, 2, True, 1),
        (1, 0, 0, 0, True, 0, False, 0),
        (2, 0, 0, 0, True, 0, False, 0),
        (3, 0, 0, 0, True, 0, False, 0),
        (4, 1, 0, 0, True, 1, False, 0),
        (5, 0, 1, 1, True, 0, False, 0),
    ]


def test_reads_all_columns_of_very_wide_file(spark):
    symbols = [f"T{i}" for i in range(5_000)]
    header = ",".join(["Date", *(f"Close_{symbol}" for symbol in symbols)])
    line = ",".join([str(date(2026, 3, 2)), *map(str, range(5_000))])
    downloads_df = make_downloads_df(
        spark, [(1, NIGHTLY_FETCH_TIME, f"{header}\n{line}")]
    )
    actual_df = wide_feed.latest_bars(downloads_df, tickers(spark, *symbols))
    assert dict(collect_sorted_tuples(actual_df, "ticker", "close")) == dict(
        zip(symbols, range(5_000))
    )


@pytest.mark.parametrize("feed", ["json", "wide"])
def test_ingest_reports_missing_tickers_and_preserves_bars_on_empty_feed(
    spark, warehouse, caplog, feed
):
    ticker_lists_df = make_ticker_lists_df(
        spark, '{"brasil": ["A", "GONE"], "eua": ["A", "GONE"]}'
    )
    if feed == "json":
        ingest = bronze.ingest_json_feed
        feed_df = make_responses_df(
            spark, [(1, "A", NIGHTLY_FETCH_TIME, VALID_PAYLOAD)]
        )
        bars_table = tables.JSON_BARS
        missing_table = tables.MISSING_JSON_TICKERS
    else:
        ingest = bronze.ingest_wide_feed
        feed_df = make_downloads_df(spark, [(1, NIGHTLY_FETCH_TIME, PANEL_CSV)])
        bars_table = tables.WIDE_BARS
        missing_table = tables.MISSING_WIDE_TICKERS
    ingest(warehouse, ticker_lists_df, feed_df)
    loaded_rows = collect_sorted_tuples(warehouse.read(bars_table))
    assert (
        loaded_rows
        and collect_sorted_tuples(warehouse.read(missing_table)) == [("GONE",)]
        and "GONE" in caplog.text
    )

    with pytest.raises(EmptyTableError):
        ingest(warehouse, ticker_lists_df, feed_df.limit(0))
    assert collect_sorted_tuples(warehouse.read(bars_table)) == loaded_rows
    assert collect_sorted_tuples(warehouse.read(missing_table)) == [("A",), ("GONE",)]


def test_parses_valid_json_exceeding_default_parser_limits(spark):
    members = [
        *(f'"deep": {"[" * depth}"]"{"]" * depth}' for depth in (1_200, 100_000)),
        f'"number": {"7" * 1_100}',
        f'"{"k" * 60_000}": 1',
        f'"text": "{"x" * 21_000_000}"',
        f'"broken": {"[" * 100_000}1,{"]" * 100_000}',
    ]
    rows = [
        (response_id, "A", NIGHTLY_FETCH_TIME, f"{{{member}, {VALID_PAYLOAD[1:]}")
        for response_id, member in enumerate(members)
    ]
    actual_df = json_feed.flatten(json_feed.parse(make_responses_df(spark, rows)))
    assert collect_sorted_tuples(
        actual_df, "response_id", "outcome", "date", "close"
    ) == [
        *((response_id, "ok", to_epoch_seconds(day(0)), 1) for response_id in range(5)),
        (5, "not_json", None, None),
    ]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_volume_with_any_fractional_part_is_null(spark):
    volumes = {
        **dict.fromkeys(
            ["1e-30", "1e-400", "1200.00000000000000000001", f"12.{'0' * 50}1", '"5"']
        ),
        **{"1.2e3": 1200, "9007199254740993e0": 2**53 + 1, "0e7": 0, "1200.0": 1200},
    }
    payloads = [
        make_json_payload([{"volume": 77}]).replace("77", text) for text in volumes
    ]
    rows = [
        (response_id, "A", NIGHTLY_FETCH_TIME, payload)
        for response_id, payload in enumerate(payloads)
    ]
    actual_df = json_feed.flatten(json_feed.usable(make_responses_df(spark, rows)))
    assert collect_sorted_tuples(actual_df, "response_id", "volume") == list(
        enumerate(volumes.values())
    )


def test_filters_unlisted_tickers_before_parsing_and_reduces_rows_before_shuffle(spark):
    listed_tickers = prepare_lookup_table(tickers(spark, "A"))
    plan = get_physical_plan(
        json_feed.get_latest_bars(
            make_responses_df(spark, [(1, "A", NIGHTLY_FETCH_TIME, VALID_PAYLOAD)]),
            listed_tickers,
        )
    )
    plan_nodes = [
        "Exchange hashpartitioning",
        "Partial",
        "ArrowEvalPython",
        "[sealed",
        "LeftSemi",
    ]
    assert sorted(plan_nodes, key=plan.rindex) == plan_nodes


def test_parses_older_responses_only_for_tickers_without_usable_latest_fetch(
    spark, monkeypatch
):
    def make_payload(close: int) -> str:
        return make_json_payload([{"date": to_epoch_seconds(day(0)), "close": close}])

    def parse_spy(df):
        parsed_ids.append(
            [response_id for (response_id,) in collect_sorted_tuples(df, "response_id")]
        )
        return original_parse(df)

    parsed_ids = []
    original_parse = json_feed.parse
    previous_night = NIGHTLY_FETCH_TIME - timedelta(days=1)
    monkeypatch.setattr(json_feed, "parse", parse_spy)
    rows = [
        (1, "A", NIGHTLY_FETCH_TIME, make_payload(1)),
        (2, "A", previous_night, make_payload(2)),
    ]
    rows += [
        (3, "B", LATER_FETCH_TIME, "{"),
        (4, "B", previous_night, make_payload(4)),
        (5, "B", previous_night, make_payload(5)),
    ]
    rows += [
        (6, "C", previous_night, make_payload(6)),
        (7, "UNLISTED", previous_night, make_payload(7)),
    ]

    listed_tickers = checkpoint_with_metrics(tickers(spark, "A", "B", "C", "D"))
    actual_df = json_feed.get_latest_bars_from_log(
        make_responses_df(spark, rows), listed_tickers
    )

    assert collect_sorted_tuples(actual_df, "ticker", "close") == [
        ("A", 1),
        ("B", 5),
        ("C", 6),
    ]
    assert parsed_ids == [[1, 3], [4, 5, 6]]
    assert (
        collect_sorted_tuples(
            json_feed.get_latest_bars_from_log(
                make_responses_df(spark, []), listed_tickers
            )
        )
        == []
    )

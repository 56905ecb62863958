"""Tests for running each job from the command line."""

import pytest

from oddtape import tables
from oddtape.cli import main
from oddtape.queries import feeds_sql
from oddtape.sources.database import Database, create_embedded_jdbc_options
from tests.made_up import make_json_payload
from tests.support import assert_rows_equal, run_sql, collect_sorted_tuples


@pytest.fixture
def run(spark, odd_source, warehouse, tmp_path):
    paths = {
        "SOURCE": odd_source,
        "STORE": warehouse.root.location,
        "TMP": str(tmp_path),
    }

    def run_commands(*commands: str) -> None:
        for command in commands:
            assert main([arg.format_map(paths) for arg in command.split()]) == 0

    return run_commands


def test_pipeline_stages_run_individually(run, odd_source, warehouse, capsys):
    run(
        "ingest-json --source {SOURCE} --store {STORE}",
        "ingest-wide --source {SOURCE} --store {STORE}",
        "conform --store {STORE}",
        "features --store {STORE}",
        "detect --store {STORE} --contamination-pct 10",
        "report --store {STORE} --market eua --tickers A B --start 2026-04-01",
    )
    expected = run_sql(odd_source, feeds_sql.REFRESHED_FEATURES)
    assert_rows_equal(warehouse.read(tables.STOCK_FEATURES), expected)
    assert collect_sorted_tuples(warehouse.read(tables.REPORT_SUMMARY)) == [
        (12, 6, 6, 60, 60)
    ]
    assert warehouse.read(tables.REPORT_SERIES).count() == 2 * 8
    assert "total_anomalies" in capsys.readouterr().out

    count_sql = "SELECT count(*) + 9000 FROM gold.isolation_forest"
    assert main(["sql", count_sql, "--warehouse", warehouse.root.location]) == 0
    assert "9120" in capsys.readouterr().out

    run("rebuild --store {STORE}", "obsolete --warehouse {STORE}")
    assert len(capsys.readouterr().out.splitlines()) == 2


def test_refresh_runs_against_jdbc_store(spark, run, odd_source):
    options = create_embedded_jdbc_options(spark)
    run(f"refresh --source {{SOURCE}} --store {options['url']} --retries 0")
    database = Database(spark, options)
    expected = run_sql(odd_source, feeds_sql.REFRESHED_FEATURES)
    assert_rows_equal(database.read(tables.STOCK_FEATURES), expected)
    assert database.read(tables.SCORES).filter("anomaly_flag = -1").count() == 4


def test_stream_and_query_read_fetched_responses(spark, run, warehouse, tmp_path):
    # Stub both services with local files containing synthetic data.
    (tmp_path / "symbols.json").write_text('{"brasil": ["A3"], "eua": ["A"]}')
    (tmp_path / "A3").write_text(make_json_payload([{"close": 1}]))
    (tmp_path / "A").write_text("Date,Close_A\n2026-03-02,1\n")
    run(
        "fetch --source {TMP}/raw --ticker-files {TMP}/symbols.json"
        " --json-url file://{TMP}/{{symbols}} --wide-client file://{TMP}/{{symbols}}",
        "stream responses --source {TMP}/raw --warehouse {STORE}",
        "query feeds.wide_download_audit --source {TMP}/raw --output {TMP}/audit",
    )
    assert spark.read.parquet(warehouse.location(tables.RESPONSE_LOG)).count() == 1
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/audit"), "valid_lines"
    ) == [(1,)]


def test_missing_input_is_reported_without_traceback(spark, tmp_path, caplog):
    assert main(["detect", "--store", str(tmp_path)]) == 1
    assert "gold.stock_features has not been written" in caplog.text


def test_nightly_run_with_jdbc_store_requires_persistent_journal(spark, caplog):
    assert (
        main("refresh --source unused --store jdbc:derby:unused --night monday".split())
        == 1
    )
    assert "--journal" in caplog.text


@pytest.mark.parametrize("command", ["fetch", "night --store {0}/store"])
def test_fetch_without_usable_responses_fails_and_logs_tickers(
    spark, tmp_path, caplog, command
):
    (tmp_path / "symbols.json").write_text('{"brasil": ["A3"], "eua": ["A"]}')
    options = (
        " --source {0}/raw --ticker-files {0}/symbols.json --retries 0"
        " --json-url file://{0}/symbols.json --wide-client file://{0}/symbols.json"
    )
    assert main((command + options).format(tmp_path).split()) == 1
    assert "['A3']" in caplog.text and "no usable answer" in caplog.text
    assert (
        list(tmp_path.rglob("*outcomes*"))
        and not (tmp_path / "store" / "bronze").exists()
    )

"""Tests that table writes are atomic and intermediate data uses the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import ParseException

from oddtape import tables
from oddtape.errors import MissingTableError, PipelineError
from oddtape.execution.scratch import materialize, get_checkpoint_dir
from oddtape.sources.warehouse import Warehouse
from oddtape.tables import Table
from tests.support import make_df, collect_sorted_tuples

PAIRS_TABLE = Table("test.pairs", "k string, v int", ("k",))


def make_pairs_df(spark, **values):
    return make_df(spark, PAIRS_TABLE.schema, values.items())


def test_reading_uncommitted_table_raises(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.read(PAIRS_TABLE)


def test_failed_write_is_not_visible_to_readers(spark, warehouse):
    warehouse.replace(PAIRS_TABLE, make_pairs_df(spark, a=1))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "string(id) AS k", "IF(id = 99, raise_error('made-up failure'), 0) AS v"
    )
    for write in (warehouse.replace, warehouse.merge):
        with pytest.raises(Exception, match="made-up failure"):
            write(PAIRS_TABLE, failing_df)
        assert collect_sorted_tuples(warehouse.read(PAIRS_TABLE)) == [("a", 1)]
    warehouse.merge(PAIRS_TABLE, make_pairs_df(spark, b=2))
    assert collect_sorted_tuples(warehouse.read(PAIRS_TABLE)) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize(("bulk", "obsolete"), [(0, [1, 2, 3, 4]), (20_000, [2, 3, 4])])
def test_merges_apply_in_order_and_only_large_merges_rewrite_table(
    spark, tmp_path, bulk, obsolete
):
    warehouse = Warehouse(spark, str(tmp_path), max_changes=3)
    expected = initial = {"a": 1, "b": 1} | {f"k{i}": i for i in range(bulk)}
    warehouse.replace(PAIRS_TABLE, make_pairs_df(spark, **initial))
    initial_snapshot_df = warehouse.read(PAIRS_TABLE)
    for changes in [
        {"a": 2, "c": None},
        {"a": -1, "x": -1},
        {"a": 4, "b": -1},
        {"c": 5},
    ]:
        warehouse.merge(
            PAIRS_TABLE, make_pairs_df(spark, **changes), remove_when="v < 0"
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value != -1
        }
        assert collect_sorted_tuples(warehouse.read(PAIRS_TABLE)) == sorted(
            expected.items()
        )
    assert collect_sorted_tuples(initial_snapshot_df) == sorted(initial.items())
    assert [int(Path(path).name[:8]) for path in warehouse.obsolete()] == obsolete


def test_files_are_sorted_for_data_skipping(spark, warehouse):
    table = Table("test.sorted", "v bigint", sort_by=("v",))
    warehouse.replace(table, spark.range(50, numPartitions=1).selectExpr("-id AS v"))
    assert warehouse.read(table).toArrow()["v"].to_pylist() == list(range(-49, 1))


def test_table_is_partitioned_by_month_without_shuffle(spark, warehouse):
    table = Table("test.dated", "date date", sort_by=("date",))
    dates_df = spark.range(90).selectExpr(
        "date_add(DATE '2026-01-01', int(id)) AS date"
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "by month")
    try:
        warehouse.replace(table, dates_df, by_month=True)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("by month"))
    assert [len(job.stageIds) for job in jobs] == [1]
    assert warehouse.read_by_month(table).filter("month = 202602").count() == 28


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(PipelineError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_metadata_and_change_history_survive_merges_but_reset_on_replace(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), max_changes=2)
    warehouse.replace(
        PAIRS_TABLE, make_pairs_df(spark, a=1, b=1), notes={"made": "by/hand+"}
    )
    initial_version = warehouse.stamp(PAIRS_TABLE)
    assert (
        collect_sorted_tuples(warehouse.changes_since(PAIRS_TABLE, initial_version))
        == []
    )
    for changes in [{"a": 2, "c": 2}, {"a": 3}, {"d": 4}]:
        warehouse.merge(PAIRS_TABLE, make_pairs_df(spark, **changes))
    assert warehouse.notes(PAIRS_TABLE)["made"] == "by/hand+"
    assert collect_sorted_tuples(
        warehouse.changes_since(PAIRS_TABLE, initial_version)
    ) == [("a", 3), ("c", 2), ("d", 4)]
    warehouse.replace(PAIRS_TABLE, make_pairs_df(spark, a=1))
    assert warehouse.changes_since(
        PAIRS_TABLE, initial_version
    ) is None and "made" not in warehouse.notes(PAIRS_TABLE)


def test_sql_resolves_table_names_to_current_snapshots(spark, warehouse):
    def write_tickers(table, *tickers):
        warehouse.replace(table, make_df(spark, table.schema, zip(tickers)))

    write_tickers(tables.MISSING_JSON_TICKERS, "A", "B")
    write_tickers(tables.MISSING_WIDE_TICKERS, "B", "C")
    sql = """
        WITH missing_wide_tickers AS (SELECT 'shadow' AS ticker) -- isn't gold.models
        SELECT missing_json_tickers.ticker, 'gold.models {}' AS text
        FROM bronze.missing_json_tickers JOIN `BRONZE`.`missing_wide_tickers` USING (ticker);"""
    initial_result_df = warehouse.query(sql)
    write_tickers(tables.MISSING_WIDE_TICKERS, "A")
    reopened_warehouse = Warehouse(spark.newSession(), warehouse.root.location)
    assert collect_sorted_tuples(reopened_warehouse.query(sql)) == [
        ("A", "gold.models {}")
    ]
    assert collect_sorted_tuples(initial_result_df.select("ticker")) == [("B",)]
    for table_name in (
        "gold.models",
        "gold.unheard_of",
        "silver.bar_log",
        "missing_json_tickers",
    ):
        with pytest.raises(MissingTableError):
            warehouse.query(f"SELECT * FROM {table_name}")
    with pytest.raises(ParseException):
        warehouse.query("INSERT INTO bronze.missing_json_tickers VALUES ('Z')")

"""Tests that key lookups too large to broadcast avoid a full shuffle of the target table."""

import pytest
from pyspark.sql import DataFrame

from oddtape import tables
from oddtape.execution.probing import with_columns_of, with_keys, without_keys
from oddtape.execution.sizing import BROADCAST_ROWS_SETTING, checkpoint_with_metrics
from oddtape.operators.incremental import filter_by_keys, materialize_with_date_metrics
from oddtape.plans import gold
from oddtape.tables import TICKER_DAY_KEY, Table
from tests.support import make_df, session_setting, collect_sorted_tuples


@pytest.fixture
def few_broadcasts(spark):
    with (
        session_setting(spark, BROADCAST_ROWS_SETTING, "50"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        yield


def make_scores_df(spark, start: int, end: int) -> DataFrame:
    """Build synthetic scores for sequentially numbered tickers on a single date."""
    return spark.range(start, end).selectExpr(
        "'eua' AS market",
        "string(id) AS ticker",
        "DATE '2026-03-02' AS date",
        *(
            f"{'1L' if 'flag' in name else '0D'} AS {name}"
            for name in tables.SCORES.columns[3:]
        ),
    )


def count_output_and_shuffled_rows(df: DataFrame) -> tuple[int, int]:
    """Execute `df` and return its row count and the number of shuffle records written."""
    row_count, shuffled_count = len(df.collect()), 0
    plan_nodes = [df._jdf.queryExecution().executedPlan()]
    for node in plan_nodes:
        plan_nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            shuffled_count += node.metrics().apply("shuffleRecordsWritten").value()
    return row_count, shuffled_count


@pytest.mark.parametrize("limit", ["0", "2", "30", "1000"])
def test_probe_joins_match_standard_joins_regardless_of_filter_saturation(spark, limit):
    df = make_df(
        spark, "k int, v int", [(k, v) for k in [None, *range(300)] for v in (1, 2)]
    )
    probe = checkpoint_with_metrics(
        make_df(spark, "k int, w int", [(k, 7) for k in [None, 0, *range(0, 500, 5)]])
    )
    with session_setting(spark, BROADCAST_ROWS_SETTING, limit):
        for join_fn, join_type in {
            with_keys: "semi",
            without_keys: "anti",
            with_columns_of: "left",
        }.items():
            assert collect_sorted_tuples(
                join_fn(df, probe, ["k"])
            ) == collect_sorted_tuples(df.join(probe.rows, "k", join_type))


def test_large_batch_shuffles_only_candidate_matches(spark, few_broadcasts):
    stored_df = make_scores_df(spark, 0, 20_000).selectExpr("*", "202603 AS month")
    batch = materialize_with_date_metrics(make_scores_df(spark, 19_900, 20_100))
    row_count, shuffled_count = count_output_and_shuffled_rows(
        filter_by_keys(stored_df, batch, TICKER_DAY_KEY)
    )
    assert row_count == 100 and shuffled_count < 2_000


def test_read_after_large_merge_avoids_full_shuffle(spark, warehouse, few_broadcasts):
    table = Table("test.numbers", "id bigint", ("id",))
    warehouse.replace(table, spark.range(20_000))
    warehouse.merge(table, spark.range(19_900, 20_100))
    row_count, shuffled_count = count_output_and_shuffled_rows(warehouse.read(table))
    assert row_count == 20_100 and shuffled_count < 2_000


def test_scores_use_zstd_and_lookups_avoid_full_shuffle(
    spark, warehouse, few_broadcasts
):
    warehouse.replace(tables.SCORES, make_scores_df(spark, 0, 20_000))
    stored_df = warehouse.read_by_month(tables.SCORES)
    candidates = materialize_with_date_metrics(make_scores_df(spark, 19_950, 20_150))
    row_count, shuffled_count = count_output_and_shuffled_rows(
        gold.filter_unscored(stored_df, candidates)
    )
    assert row_count == 150 and shuffled_count < 2_000
    files = [path for path in stored_df.inputFiles() if path.endswith(".parquet")]
    assert {path.split(".")[-2] for path in files} == {"zstd"}

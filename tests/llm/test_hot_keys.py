"""Tests that Spark can split the skewed partition when one join key holds most rows."""

from contextlib import ExitStack

import pytest

from oddtape.execution.scratch import materialize
from oddtape.execution.sizing import BROADCAST_ROWS_SETTING
from oddtape.llm import components, warc
from tests.support import get_physical_plan, collect_records, session_setting

_ROW_COUNT = 20_000
# Disable broadcasts and lower the AQE thresholds so that a small table behaves like a large one.
_LARGE_DATA_CONF = {
    BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with ExitStack() as stack:
        for key, value in _LARGE_DATA_CONF.items():
            stack.enter_context(session_setting(spark, key, value))
        yield


def test_resolve_revisits_uses_skew_join_for_hot_response(spark):
    records_df = spark.range(_ROW_COUNT, numPartitions=4).selectExpr(
        "string(id) AS record_id",
        "IF(id = 0, 'response', 'revisit') AS record_type",
        "id AS page_id",
        "IF(id = 0, NULL, '0') AS refers_to_record",
        "'D' AS payload_digest",
        "binary(IF(id = 0, 'same', '')) AS payload",
    )
    resolved_df = warc.resolve_revisits(records_df)
    actual = [
        (row["payload_bytes"], row["refers_to"]) for row in collect_records(resolved_df)
    ]
    assert (actual.count((4, None)), actual.count((4, 0))) == (1, _ROW_COUNT - 1)
    assert "skew=true" in get_physical_plan(resolved_df)


def test_large_star_uses_skew_join_for_high_degree_node(spark):
    edges_df = spark.range(1, _ROW_COUNT, numPartitions=4).selectExpr(
        "id", "IF(id = 1, 0L, 1L) AS root"
    )
    result_df = components._large_star(materialize(edges_df))
    assert [row["root"] for row in collect_records(result_df)] == [0] * (_ROW_COUNT - 1)
    assert "skew=true" in get_physical_plan(result_df)

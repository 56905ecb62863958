"""Tests that updates read only the affected partitions and keep tables consistent."""

import random
from itertools import count
from pathlib import Path

import pytest

from oddtape import tables
from oddtape.errors import MismatchError
from oddtape.operators.incremental import materialize_with_date_metrics
from oddtape.plans import gold
from oddtape.streaming.bars import maintain_self_zscores
from tests import brute_force
from tests.made_up import make_bar_version, generate_random_walk
from tests.support import (
    assert_rows_equal,
    day,
    make_df,
    collect_records,
    collect_sorted_tuples,
)

_WINDOW_SIZE = 5


def make_bar_versions_df(spark, *rows):
    return make_df(spark, tables.CURRENT_BARS.schema, rows)


@pytest.fixture
def stocked(spark, warehouse):
    """Return a warehouse with daily bars and features for four tickers, March 2 to September 17."""
    rng, ids = random.Random(1), count()
    rows = [
        make_bar_version("eua", ticker, day(day_offset), close, next(ids))
        for ticker in "ABCD"
        for day_offset, close in enumerate(generate_random_walk(rng, 200))
    ]
    gold.store_bars_and_features(
        warehouse, make_bar_versions_df(spark, *rows), _WINDOW_SIZE
    )
    return warehouse


def expected_features(warehouse):
    return brute_force.features(
        collect_records(warehouse.read(tables.CURRENT_BARS)), _WINDOW_SIZE
    )


def test_new_day_new_ticker_and_late_correction_read_only_affected_partitions(
    spark, stocked
):
    new_bars = [
        make_bar_version("eua", ticker, day(200), 50.0, 5_000)
        for ticker in ("A", "B", "C", "NEW")
    ]
    correction = make_bar_version("eua", "A", day(44), 1.0, 5_001)
    unaffected_files = {
        path: path.read_bytes()
        for path in Path(stocked.root.location).rglob("month=*/*.parquet")
        if path.parent.name not in ("month=202604", "month=202609")
    }
    assert len({path.parent for path in unaffected_files}) == 2 * 5
    for path in unaffected_files:
        path.write_bytes(b"made unreadable for this test")

    gold.update_features(stocked, make_bar_versions_df(spark, *new_bars, correction))

    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert_rows_equal(stocked.read(tables.STOCK_FEATURES), expected_features(stocked))


def test_live_zscores_reject_window_size_mismatch(spark, warehouse):
    warehouse.create_if_missing(tables.LIVE_ZSCORES, {"window": "5"})
    with pytest.raises(MismatchError):
        maintain_self_zscores(make_bar_versions_df(spark), warehouse, window=14)

"""Shared fixtures for the Spark session and source data directories."""

import os
from pathlib import Path

import pytest

from oddtape import tables
from oddtape.queries import models
from oddtape.session import build_session
from oddtape.sources.warehouse import Warehouse
from tests import made_up
from tests.support import write_input_file, collect_records


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "oddtape-tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            # On tiny tables the JVM's optimizing compiler costs far more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "4g",
            # Results must not depend on the session time zone, so use the largest UTC offset.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_source() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("odd")
    stock_bars, bar_updates = made_up.make_edge_case_versions()
    write_input_file(source_dir, tables.STOCK_BARS, stock_bars)
    write_input_file(source_dir, tables.BAR_UPDATES, bar_updates)
    made_up.write_feed_inputs(source_dir)
    return str(source_dir)


@pytest.fixture(scope="session")
def verdicts(spark, odd_source) -> list[dict]:
    return collect_records(models.detect_anomalies(spark, odd_source))

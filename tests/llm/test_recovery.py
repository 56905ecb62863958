"""Tests that losing shuffle output, as in an executor failure, does not change results."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from oddtape.llm import queries
from tests.support import assert_rows_equal, collect_records

# Shuffle loss may occur too late to have an effect, so rerun the query until a stage is retried.
_MAX_RUNS = 20


@contextmanager
def _simulate_shuffle_loss(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister all shuffle output once per job and yield the IDs of stages observed retrying."""
    map_output_tracker = (
        spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    )
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    retried_stage_ids = set()

    def inject_shuffle_loss() -> None:
        affected_job_ids = set()
        while not stop_event.wait(0.01):
            stages = filter(
                None,
                map(status_tracker.getStageInfo, status_tracker.getActiveStageIds()),
            )
            retried_stage_ids.update(
                stage.stageId for stage in stages if stage.currentAttemptId
            )
            active_job_ids = set(status_tracker.getActiveJobsIds())
            if active_job_ids and not active_job_ids & affected_job_ids:
                affected_job_ids |= active_job_ids
                map_output_tracker.removeOutputsOnExecutor("driver")

    thread = Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield retried_stage_ids
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query", [queries.language_model_scores, queries.archive_round_trip]
)
def test_stage_retries_do_not_change_results(spark, sample_source, query):
    expected = collect_records(query(spark, sample_source))
    with _simulate_shuffle_loss(spark) as retried_stage_ids:
        for _ in range(_MAX_RUNS):
            assert_rows_equal(query(spark, sample_source), expected)
            if retried_stage_ids:
                break
    assert retried_stage_ids

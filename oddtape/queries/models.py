"""Queries for Isolation Forest training, scoring and diagnostics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from oddtape import tables
from oddtape.execution.parallel import run_in_parallel
from oddtape.execution.scratch import materialize
from oddtape.operators import detection, diagnostics, forest, sketches, versions
from oddtape.operators.detection import BY_MARKET
from oddtape.operators.features import MODEL_COLUMNS, build_features, filter_scorable
from oddtape.plans import gold
from oddtape.queries.features import closes, model_input
from oddtape.settings import DEFAULT_FOREST_SETTINGS
from oddtape.sources.inputs import read_versions
from oddtape.sources.warehouse import Warehouse


def _materialize_training_rows(spark: SparkSession, source: str) -> DataFrame:
    return materialize(model_input(spark, source))


def _materialize_raw_scores(spark: SparkSession, source: str) -> DataFrame:
    return materialize(forest_path_scores(spark, source).select("market", "raw_score"))


def detect_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Score the ticker-days with a full rolling window and flag each market's most anomalous 3%."""
    warehouse = Warehouse.temporary(spark)
    gold.store_features(warehouse, closes(spark, source))
    gold.detect_anomalies(warehouse)
    return warehouse.read(tables.SCORES)


def forest_training_samples(spark: SparkSession, source: str) -> DataFrame:
    """Return the training sample for each tree in each market's forest."""
    return forest.sample_training_rows(
        _materialize_training_rows(spark, source), BY_MARKET
    )


def forest_fit(spark: SparkSession, source: str) -> DataFrame:
    """Fit one forest per market and return the tree nodes."""
    return forest.fit(_materialize_training_rows(spark, source), BY_MARKET).nodes


def forest_path_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each row's mean path length and raw score using its market's forest."""
    training_df = _materialize_training_rows(spark, source)
    return forest.fit(training_df, BY_MARKET).score(training_df)


def contamination_thresholds(
    spark: SparkSession, source: str, contamination_pcts: Sequence[int] = (1, 3, 5, 10)
) -> DataFrame:
    """Compute each market's exact score threshold and anomaly count per contamination rate."""
    return detection.compute_thresholds(
        _materialize_raw_scores(spark, source), contamination_pcts
    )


def approx_contamination_threshold(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each market's score threshold in one pass, with an exact count of rows below it."""
    scores = _materialize_raw_scores(spark, source)
    return sketches.estimate_offsets(scores, DEFAULT_FOREST_SETTINGS.contamination_pct)


def score_new_bars(spark: SparkSession, source: str) -> DataFrame:
    """Score the ticker-days made scorable by the updates, using the previously saved models."""
    warehouse = Warehouse.temporary(spark)
    gold.store_bars_and_features(warehouse, read_versions(spark, source))
    gold.detect_anomalies(warehouse)
    gold.update_features(warehouse, read_versions(spark, source, tables.BAR_UPDATES))
    return gold.score_new_rows(warehouse)


def walk_forward_detection(spark: SparkSession, source: str) -> DataFrame:
    """Backtest by scoring each month with a model trained only on earlier months."""
    return diagnostics.walk_forward(_materialize_training_rows(spark, source))


def refit_flag_changes(spark: SparkSession, source: str) -> DataFrame:
    """Report which ticker-days change anomaly flag when models are refitted after the updates."""

    def fit_predict(daily_closes: DataFrame) -> DataFrame:
        training_df = filter_scorable(build_features(daily_closes)).selectExpr(
            *MODEL_COLUMNS
        )
        return detection.train(materialize(training_df))[1]

    existing = read_versions(spark, source)
    updates = read_versions(spark, source, tables.BAR_UPDATES)
    predictions_before, predictions_after = run_in_parallel(
        spark,
        lambda: fit_predict(versions.get_current_closes(existing)),
        lambda: fit_predict(versions.upsert_closes(existing, updates)),
    )
    return diagnostics.compare_flags(predictions_before, predictions_after)


def forest_seed_stability(
    spark: SparkSession, source: str, seeds: Sequence[int] = (42, 43, 44, 45, 46)
) -> DataFrame:
    """Count the seeds whose forest flags each row, to separate stable anomalies from noise."""
    return diagnostics.compute_seed_stability(
        _materialize_training_rows(spark, source), seeds
    )


def per_ticker_forests(spark: SparkSession, source: str) -> DataFrame:
    """Detect anomalies with one forest per ticker, so volatile stocks do not dominate the flags."""
    return detection.detect_per_ticker(model_input(spark, source))


def anomaly_feature_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each anomaly to its daily return, rolling z-score or peer z-score."""
    return diagnostics.compute_feature_attribution(
        *detection.train(_materialize_training_rows(spark, source))
    )


def forest_rule_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Measure the agreement between each market's anomaly flags and the baseline z-score rule."""
    _, predictions = detection.train(_materialize_training_rows(spark, source))
    return diagnostics.compute_rule_agreement(predictions)

"""Build and maintain the gold tables: features, models, scores and sketches.

Lineage is recorded in table metadata (`notes`): features store their `window` and the `bars`
version, models their `window` and `fit` ID, and scores their `fit` ID and the `features` version.
Jobs use this metadata to update incrementally where possible and to reject inconsistent tables.
"""

from collections.abc import Callable, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from oddtape import tables
from oddtape.errors import MismatchError
from oddtape.execution.sizing import CheckpointResult, checkpoint_with_metrics
from oddtape.operators import detection, incremental, sketches
from oddtape.operators.conform import LAST_DELIVERED, daily_closes
from oddtape.operators.detection import Detector
from oddtape.operators.features import MODEL_COLUMNS, build_features, filter_scorable
from oddtape.operators.series import with_own_features
from oddtape.plans import series, silver
from oddtape.settings import (
    DEFAULT_FOREST_SETTINGS,
    ROLLING_WINDOW_SIZE,
    ForestSettings,
)
from oddtape.sources.store import Store
from oddtape.sources.warehouse import Warehouse
from oddtape.tables import CURRENT_BARS, MODELS, SCORES, STOCK_FEATURES, TICKER_DAY_KEY


def store_features(
    store: Store, closes: DataFrame, window: int = ROLLING_WINDOW_SIZE
) -> None:
    """Overwrite the feature table. Expects one `market` and `close` per ticker and date."""
    store.replace(
        STOCK_FEATURES,
        _build_features_from_closes(closes, window),
        notes={"window": str(window)},
    )


def features_from_silver(
    store: Store,
    dedup_rule: Sequence[str] = LAST_DELIVERED,
    window: int = ROLLING_WINDOW_SIZE,
) -> None:
    """Rebuild the feature table from silver bars, deduplicated per ticker-day by `dedup_rule`."""
    store_features(store, daily_closes(store.read(tables.BARS), dedup_rule), window)


def store_bars_and_features(
    store: Store, bar_versions: DataFrame, window: int = ROLLING_WINDOW_SIZE
) -> None:
    """Overwrite the current bars and features, prepared for incremental updates in a warehouse."""
    silver.store_current_bars(store, bar_versions)
    if not isinstance(store, Warehouse):
        store_features(store, store.read(CURRENT_BARS), window)
        return
    metadata = {"window": str(window), "bars": store.stamp(CURRENT_BARS)}
    features = _build_features_from_closes(store.read(CURRENT_BARS), window)
    store.replace(STOCK_FEATURES, features, notes=metadata, by_month=True)
    series.index(store, STOCK_FEATURES)


def get_stored_window(store: Store, requested: int | None = None) -> int:
    """Return the stored features' window size, raising `MismatchError` if `requested` differs."""
    window = int(
        store.notes(STOCK_FEATURES).get("window", requested or ROLLING_WINDOW_SIZE)
    )
    if requested not in (None, window):
        raise MismatchError(
            f"the features have a window of {window}, not {requested}; rebuild them"
        )
    return window


def update_features(
    warehouse: Warehouse,
    updates: DataFrame,
    window: int | None = None,
    on_change: Callable[[CheckpointResult], None] | None = None,
) -> CheckpointResult:
    """Upsert `updates` into the current bars and rewrite only the features that have changed.

    Returns the changed rows with a `change` column. They are passed to `on_change` before the
    features are merged, so that it can update downstream tables.

    All bar changes since the version recorded in the feature metadata are processed, including
    those already merged by another job or by an interrupted run.
    """
    window = get_stored_window(warehouse, window)
    processed_version = warehouse.notes(STOCK_FEATURES).get("bars")
    if warehouse.changes_since(CURRENT_BARS, processed_version) is None:
        raise MismatchError(
            "the features do not stem from the current bars; rebuild them"
        )
    silver.upsert_bars(warehouse, updates)
    changed_bars = checkpoint_with_metrics(
        warehouse.changes_since(CURRENT_BARS, processed_version)
    )
    if not changed_bars.count:
        empty_df = (
            warehouse.read(STOCK_FEATURES).selectExpr("*", "'same' AS change").limit(0)
        )
        return CheckpointResult(empty_df, 0, {})
    transform = partial(with_own_features, window=window)
    ticker_changes = series.compute_changes(
        warehouse, STOCK_FEATURES, changed_bars, transform, context=window + 1
    )
    changes = incremental.compute_feature_changes(
        warehouse.read_by_month(STOCK_FEATURES), ticker_changes
    )
    if changes.count and on_change is not None:
        on_change(changes)
    warehouse.merge(
        STOCK_FEATURES, changes.rows, notes={"bars": warehouse.stamp(CURRENT_BARS)}
    )
    return changes


def load_model_input(store: Store, window: int | None = None) -> DataFrame:
    """Load the stored feature rows that a model can score."""
    features = store.read(STOCK_FEATURES)
    return filter_scorable(features, get_stored_window(store, window)).selectExpr(
        *MODEL_COLUMNS
    )


def detect_anomalies(
    store: Store,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    window: int | None = None,
) -> None:
    """Fit a detector per market on the stored features, then overwrite the scores and models.

    If the job is interrupted between the two writes, `load_detector` rejects the stale models.
    """
    window = get_stored_window(store, window)
    metadata = {"window": str(window), "fit": uuid4().hex}
    if isinstance(store, Warehouse):
        metadata["features"] = store.stamp(STOCK_FEATURES)
    detector, scores = detection.train(load_model_input(store, window), settings)
    store.replace(SCORES, scores, notes=metadata)
    store.replace(MODELS, detector.to_table(), notes=metadata)


def load_detector(store: Store) -> Detector:
    """Load the detector saved by `detect_anomalies`, checking that it matches the stored tables."""
    model_metadata = store.notes(MODELS)
    if model_metadata.get("fit") != store.notes(SCORES).get("fit"):
        raise MismatchError(
            "the models and the scores are from different runs; detect again"
        )
    if int(model_metadata.get("window", ROLLING_WINDOW_SIZE)) != get_stored_window(
        store
    ):
        raise MismatchError(
            "the models were fitted on features of another window; detect again"
        )
    return Detector.from_table(store.read(MODELS))


def filter_unscored(scores: DataFrame, candidates: CheckpointResult) -> DataFrame:
    """Return the unscored `candidates`, which need date metrics. Avoids shuffling `scores`."""
    scored_keys = incremental.filter_by_keys(scores, candidates, TICKER_DAY_KEY).select(
        *TICKER_DAY_KEY
    )
    return candidates.rows.join(
        candidates.as_join_side(scored_keys), list(TICKER_DAY_KEY), "left_anti"
    )


def score_new_rows(warehouse: Warehouse, window: int | None = None) -> DataFrame:
    """Score all unscored feature rows with the saved models, then store and return the new scores.

    Only features changed since the last scoring run are considered, unless the table was rebuilt.
    """
    window = get_stored_window(warehouse, window)
    detector = load_detector(warehouse)
    changed_features = warehouse.changes_since(
        STOCK_FEATURES, warehouse.notes(SCORES).get("features")
    )
    features = (
        warehouse.read(STOCK_FEATURES) if changed_features is None else changed_features
    )
    candidates = incremental.materialize_with_date_metrics(
        filter_scorable(features, window).selectExpr(*MODEL_COLUMNS)
    )
    new_scores = checkpoint_with_metrics(
        detector.detect(filter_unscored(warehouse.read_by_month(SCORES), candidates))
    )
    if candidates.count:
        warehouse.merge(
            SCORES, new_scores.rows, notes={"features": warehouse.stamp(STOCK_FEATURES)}
        )
    return new_scores.rows.selectExpr(*SCORES.columns)


def store_ticker_sketches(store: Store, scorable_rows: DataFrame) -> None:
    """Overwrite the daily sketches used to estimate distinct ticker counts for any period."""
    store.replace(tables.DAILY_SKETCHES, sketches.daily_ticker_sketches(scorable_rows))


def _build_features_from_closes(closes: DataFrame, window: int) -> DataFrame:
    return build_features(closes.selectExpr("market", *TICKER_DAY_KEY, "close"), window)

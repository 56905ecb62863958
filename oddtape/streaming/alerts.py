"""Score incoming bars with the saved models and maintain the live alerts table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from oddtape import tables
from oddtape.execution.scratch import checkpoint
from oddtape.execution.sizing import CheckpointResult, checkpoint_with_metrics
from oddtape.operators.detection import IS_FLAGGED
from oddtape.operators.features import MODEL_COLUMNS, filter_scorable
from oddtape.operators.incremental import filter_by_keys, materialize_with_date_metrics
from oddtape.plans import gold
from oddtape.sources.warehouse import Warehouse
from oddtape.streaming.runtime import maintain_table
from oddtape.tables import TICKER_DAY_KEY


def maintain_alerts(
    versions: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    window: int | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into the stored bars and features, and score the changed rows.

    The warehouse must contain current bars, features, models and scores. Ticker-days already scored
    by the nightly run are skipped. The rest are written to the live scores and, while flagged, to
    the alerts. A row is retracted if later data clears its flag or makes it unscorable.

    Restart the stream after a refit to load the new models and delete the live rows that the refit
    has scored. The window size comes from the stored features; `window`, if given, must match it.
    """
    window, detector = gold.get_stored_window(warehouse, window), gold.load_detector(
        warehouse
    )
    nightly_scores_df = warehouse.read_by_month(tables.SCORES)
    join_keys = list(TICKER_DAY_KEY)

    def score_and_publish(changes: CheckpointResult) -> None:
        unscored = checkpoint_with_metrics(
            gold.filter_unscored(nightly_scores_df, changes)
        )
        if not unscored.count:
            return
        scored_df = detector.detect(
            filter_scorable(unscored.rows, window).selectExpr(*MODEL_COLUMNS)
        )
        updates_df = checkpoint(
            unscored.rows.select(*join_keys).join(
                unscored.as_join_side(scored_df), join_keys, "left"
            )
        )
        warehouse.merge(
            tables.LIVE_ALERTS, updates_df, remove_when=f"({IS_FLAGGED}) IS NOT TRUE"
        )
        warehouse.merge(
            tables.LIVE_SCORES, updates_df, remove_when="anomaly_flag IS NULL"
        )

    for table in filter(warehouse.exists, (tables.LIVE_ALERTS, tables.LIVE_SCORES)):
        rescored = checkpoint_with_metrics(
            filter_by_keys(
                nightly_scores_df,
                materialize_with_date_metrics(warehouse.read(table)),
                join_keys,
            )
        )
        if rescored.count:
            warehouse.merge(table, rescored.rows, remove_when="true")
    warehouse.create_if_missing(tables.LIVE_SCORES)
    return maintain_table(
        versions,
        warehouse,
        tables.LIVE_ALERTS,
        lambda batch_df: gold.update_features(
            warehouse, batch_df, window, score_and_publish
        ),
        interval,
    )

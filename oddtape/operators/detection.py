"""Flag rows whose isolation forest score is below their group's contamination percentile."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from oddtape.execution.scratch import materialize
from oddtape.execution.sizing import prepare_lookup_table
from oddtape.functions.expressions import aggregate_by
from oddtape.operators import forest
from oddtape.operators.forest import Forests
from oddtape.operators.percentiles import compute_percentiles
from oddtape.settings import DEFAULT_FOREST_SETTINGS, ForestSettings

IS_FLAGGED = "anomaly_flag = -1"
BY_MARKET = ("market",)

_PREDICTION_EXPRS = (
    "IF(raw_score < score_offset, -1L, 1L) AS anomaly_flag",
    "raw_score - score_offset AS anomaly_score",
)
_OFFSET_COLUMNS = ("training_rows", "score_offset")


@dataclass(frozen=True)
class Detector:
    """Fitted forests with each group's `training_rows` and anomaly threshold (`score_offset`)."""

    forests: Forests
    offsets: DataFrame

    def detect(self, df: DataFrame) -> DataFrame:
        """Add `training_rows`, `anomaly_flag` and `anomaly_score`, dropping unseen groups."""
        return self.flag(raw_scores(self.forests, df))

    def flag(self, scored: DataFrame) -> DataFrame:
        """Like `detect`, for rows that already have a `raw_score`."""
        columns = [name for name in scored.columns if name != "raw_score"]
        joined = scored.join(self.offsets, self.forests.keys)
        return joined.selectExpr(*columns, "training_rows", *_PREDICTION_EXPRS)

    def to_table(self) -> DataFrame:
        """Join tree nodes to their group's offset so both can be saved in one atomic write."""
        return self.forests.nodes.join(self.offsets, self.forests.keys)

    @classmethod
    def from_table(
        cls, table: DataFrame, keys: Sequence[str] = BY_MARKET
    ) -> "Detector":
        offsets = table.filter("tree = 0 AND node = 1").select(*keys, *_OFFSET_COLUMNS)
        return cls(
            Forests(table.drop(*_OFFSET_COLUMNS), keys), prepare_lookup_table(offsets)
        )


def raw_scores(forests: Forests, df: DataFrame) -> DataFrame:
    return forests.score(df).drop("mean_path_length")


def calibrate(
    forests: Forests, scored: DataFrame, settings: ForestSettings
) -> Detector:
    """Set each offset to the contamination percentile of the materialized raw training scores."""
    thresholds = compute_percentiles(
        scored, forests.keys, "raw_score", [settings.contamination_pct]
    )
    offsets = thresholds.selectExpr(
        *forests.keys, "row_count AS training_rows", "percentile AS score_offset"
    )
    return Detector(forests, prepare_lookup_table(offsets))


def train(
    df: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    keys: Sequence[str] = BY_MARKET,
) -> tuple[Detector, DataFrame]:
    """Fit a detector on a materialized `df` and return it with its in-sample predictions."""
    forests = forest.fit(df, keys, settings)
    scored = materialize(raw_scores(forests, df))
    detector = calibrate(forests, scored, settings)
    return detector, detector.flag(scored).drop("training_rows")


def detect_per_ticker(
    df: DataFrame, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> DataFrame:
    """Detect anomalies independently for each ticker."""
    scored = forest.score_within_tickers(df, settings)
    return scored.selectExpr(*df.columns, "training_rows", *_PREDICTION_EXPRS)


def compute_thresholds(scored: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute each market's offset and flagged row count at each contamination percentage.

    `scored` should contain materialized raw scores.
    """
    thresholds = compute_percentiles(
        scored, BY_MARKET, "raw_score", percents
    ).selectExpr(
        "market",
        "int(pct) AS contamination_pct",
        "row_count",
        "percentile AS score_offset",
    )
    return aggregate_by(
        scored.join(prepare_lookup_table(thresholds), "market"),
        thresholds.columns,
        "count_if(raw_score < score_offset) AS flagged_count",
    )

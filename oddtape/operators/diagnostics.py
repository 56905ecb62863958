"""Unsupervised detector diagnostics: backtests, seed stability, run comparison and attribution."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddtape.execution.scratch import materialize
from oddtape.execution.sizing import prepare_lookup_table
from oddtape.functions.expressions import comma_separated, aggregate_by
from oddtape.operators import forest
from oddtape.operators.detection import (
    IS_FLAGGED,
    Detector,
    calibrate,
    raw_scores,
    train,
)
from oddtape.operators.features import MODEL_COLUMNS
from oddtape.operators.percentiles import compute_percentiles
from oddtape.operators.retention import market_lookback_months
from oddtape.operators.screens import is_unusual
from oddtape.settings import (
    DEFAULT_FOREST_SETTINGS,
    FEATURES,
    LOOKBACK_MONTHS,
    ZSCORE_THRESHOLD,
    ForestSettings,
)
from oddtape.tables import TICKER_DAY_KEY

_EFFECT_COLUMNS = dict(zip(FEATURES, ("return_effect", "self_effect", "market_effect")))


def walk_forward(
    df: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    lookback_months: Mapping[str, int] = LOOKBACK_MONTHS,
) -> DataFrame:
    """Score each month of a materialized `df` with a detector trained on the preceding months."""
    keys = ["market", "month"]
    monthly = df.selectExpr("*", "trunc(date, 'month') AS month")
    folds = (
        monthly.select(*keys)
        .distinct()
        .withColumn(
            "age",
            F.explode(F.sequence(F.lit(1), market_lookback_months(lookback_months))),
        )
        .selectExpr(
            "market", "add_months(month, -age) AS month", "month AS judged_month"
        )
    )
    training = monthly.join(prepare_lookup_table(folds), keys).selectExpr(
        *MODEL_COLUMNS, "judged_month AS month"
    )
    forests = forest.fit(training, keys, settings)
    training_scores = materialize(
        raw_scores(forests, training).select(*keys, "raw_score")
    )
    return calibrate(forests, training_scores, settings).detect(monthly).drop("month")


def compute_seed_stability(
    df: DataFrame,
    seeds: Sequence[int],
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Train one detector per seed and summarize each row's predictions across seeds.

    All seeds share the same passes over `df`, which should be materialized.
    """
    literals = [f"{seed:d}L" for seed in sorted(set(seeds))]
    runs = df.selectExpr(
        *MODEL_COLUMNS, f"explode(array({comma_separated(literals)})) AS seed"
    )
    _, predictions = train(runs, settings, ["market", "seed"])
    # Sum the scores in a fixed seed order so the mean is bit-for-bit reproducible.
    total = " + ".join(
        f"max(IF(seed = {seed}, anomaly_score, NULL))" for seed in literals
    )
    min_expr = "min(anomaly_score)"
    max_expr = "max(anomaly_score)"
    return aggregate_by(
        predictions,
        ["market", *TICKER_DAY_KEY],
        f"int(count_if({IS_FLAGGED})) AS votes",
        f"{min_expr} AS min_score",
        f"least(greatest(({total}) / {len(literals)}, {min_expr}), {max_expr}) AS mean_score",
        f"{max_expr} AS max_score",
    )


def compare_flags(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the predictions of two runs for every ticker-day scored by either run."""
    before_flags, after_flags = (
        predictions.selectExpr(
            *TICKER_DAY_KEY,
            f"market AS market_{run}",
            f"anomaly_flag AS flag_{run}",
            f"anomaly_score AS score_{run}",
        )
        for run, predictions in (("before", before), ("after", after))
    )
    return before_flags.join(after_flags, list(TICKER_DAY_KEY), "full").selectExpr(
        "coalesce(market_after, market_before) AS market",
        *TICKER_DAY_KEY,
        """CASE WHEN flag_after IS NULL THEN 'only_before'
                WHEN flag_before IS NULL THEN 'only_after'
                ELSE 'both' END AS presence""",
        "flag_before",
        "score_before",
        "flag_after",
        "score_after",
        """CASE WHEN flag_after < flag_before THEN 'raised'
                WHEN flag_after > flag_before THEN 'cleared'
                WHEN flag_after = flag_before THEN 'same' END AS change""",
    )


def compute_feature_attribution(
    detector: Detector, predictions: DataFrame
) -> DataFrame:
    """Compute each flagged row's score change when one feature is set to its market median.

    A positive effect means the row becomes less anomalous. `predictions` must be the per-market
    detector's in-sample predictions, as returned by `train`.
    """
    unpivoted = predictions.unpivot("market", list(FEATURES), "feature", "reading")
    medians = compute_percentiles(
        unpivoted, ["market", "feature"], "reading", [50]
    ).selectExpr("market", "feature", "percentile AS median")
    counterfactuals = (
        predictions.filter(IS_FLAGGED)
        .join(prepare_lookup_table(medians), "market")
        .selectExpr(
            "market",
            *TICKER_DAY_KEY,
            "feature",
            f"struct({comma_separated(FEATURES)}, anomaly_score) AS actual",
            *(f"IF(feature = '{name}', median, {name}) AS {name}" for name in FEATURES),
        )
    )
    effects = aggregate_by(
        detector.detect(counterfactuals),
        ["market", *TICKER_DAY_KEY, "actual"],
        *(
            f"max(IF(feature = '{name}', anomaly_score - actual.anomaly_score, NULL)) AS {effect}"
            for name, effect in _EFFECT_COLUMNS.items()
        ),
    )
    branches = " ".join(
        f"WHEN {effect} THEN '{name}'" for name, effect in _EFFECT_COLUMNS.items()
    )
    return effects.selectExpr(
        "market",
        *TICKER_DAY_KEY,
        "actual.*",
        *_EFFECT_COLUMNS.values(),
        f"CASE greatest({comma_separated(_EFFECT_COLUMNS.values())}) {branches} END AS main_feature",
    )


def compute_rule_agreement(
    predictions: DataFrame, threshold: float = ZSCORE_THRESHOLD
) -> DataFrame:
    """Compute the per-market overlap between rows flagged by the forest and the z-score rule."""
    return aggregate_by(
        predictions,
        ["market"],
        "count(1) AS scored_rows",
        f"count_if({is_unusual(threshold)}) AS rule_rows",
        f"count_if({IS_FLAGGED}) AS forest_rows",
        f"count_if({IS_FLAGGED} AND {is_unusual(threshold)}) AS both_rows",
    ).selectExpr(
        "*", "try_divide(both_rows, rule_rows + forest_rows - both_rows) AS jaccard"
    )

"""Forward returns: measure whether flagged price moves persist or reverse more than others."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddtape.execution.scratch import materialize
from oddtape.functions.expressions import comma_separated, aggregate_by
from oddtape.functions.numeric import round2
from oddtape.operators.detection import IS_FLAGGED
from oddtape.operators.percentiles import compute_percentiles
from oddtape.operators.series import OVER_HISTORY

_GROUP_KEYS = ("market", "direction", "horizon")
_DIRECTION = (
    "element_at(array('fall', 'flat', 'rise'), int(sign(daily_variation_pct)) + 2)"
)


def with_forward_closes(closes: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Add `close_h`, the closing price `h` bars ahead, for each `h` in `horizons`."""
    if not horizons or min(horizons) < 1:
        raise ValueError(f"horizons must be positive, got {list(horizons)}")
    lead_exprs = (
        f"lead(close, {bars:d}) {OVER_HISTORY} AS close_{bars}"
        for bars in set(horizons)
    )
    return closes.selectExpr("*", *sorted(lead_exprs))


def summarize_forward_returns(
    predictions: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Compute the row count, gain count and exact median forward return for each cohort.

    The cohorts are all scored rows and flagged rows. Returns one row per market, daily return
    direction and horizon. `predictions` must include the columns added by `with_forward_closes`.
    """
    map_entries = comma_separated(
        f"{bars:d}, close_{bars}" for bars in sorted(set(horizons))
    )
    return_expr = (
        "try_divide(later_close - today_close, today_close) * 100 AS unrounded"
    )
    returns = materialize(
        predictions.selectExpr(
            "*", f"explode(map({map_entries})) AS (horizon, later_close)"
        )
        .selectExpr("*", f"{_DIRECTION} AS direction", return_expr)
        .selectExpr(
            *_GROUP_KEYS, "anomaly_flag", f"{round2('unrounded')} AS later_return"
        )
    )
    # A flagged row belongs to both cohorts.
    cohorts = f"explode(IF({IS_FLAGGED}, array('scored', 'flagged'), array('scored'))) AS cohort"
    exploded = returns.dropna().selectExpr("*", cohorts)
    keys = [*_GROUP_KEYS, "cohort"]
    counts = aggregate_by(
        exploded, keys, "count(1) AS rows", "count_if(later_return > 0) AS gains"
    )
    pivot_exprs = (
        template.format(cohort, f"FILTER (WHERE cohort = '{cohort}')")
        for cohort in ("scored", "flagged")
        for template in (
            "coalesce(max(rows) {1}, 0) AS {0}_rows",
            "coalesce(max(gains) {1}, 0) AS {0}_gains",
            "max(percentile) {1} AS {0}_median",
        )
    )
    medians = compute_percentiles(exploded, keys, "later_return", [50])
    return aggregate_by(counts.join(medians, keys), _GROUP_KEYS, *pivot_exprs)

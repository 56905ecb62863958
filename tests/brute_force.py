"""Brute-force reference implementations in plain Python, used to verify the Spark jobs."""

import math
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction
from statistics import mean, pvariance, variance

from oddtape.settings import FEATURES
from tests.support import group_records

_HIGH_PRECISION_CONTEXT = Context(prec=400, rounding=ROUND_HALF_UP)


def round2(value: float | Decimal | None) -> float | None:
    if value is None or not math.isfinite(value):
        return None
    decimal_value = Context(prec=15, rounding=ROUND_HALF_UP).create_decimal(value)
    return float(
        decimal_value.quantize(Decimal("0.01"), context=_HIGH_PRECISION_CONTEXT)
    )


def zscore(
    value: float | None, observations: list[float | None], variance_fn
) -> float | None:
    non_null = [Fraction(str(x)) for x in observations if x is not None]
    if value is None or len(set(non_null)) < 2:
        return None
    deviation = Fraction(str(value)) - mean(non_null)
    var = variance_fn(non_null)
    stddev = _HIGH_PRECISION_CONTEXT.divide(var.numerator, var.denominator).sqrt()
    return round2(
        _HIGH_PRECISION_CONTEXT.divide(deviation.numerator, deviation.denominator)
        / stddev
    )


def features(closes: list[dict], window: int = 14) -> list[dict]:
    rows = []
    for history in group_records(
        sorted(closes, key=lambda bar: bar["date"]), "ticker"
    ).values():
        returns, prev_close = [], None
        for bar in history:
            close = bar["close"]
            window_returns = returns[-window:]
            has_return = close is not None and prev_close
            return_pct = (
                round2((close - prev_close) / prev_close * 100) if has_return else None
            )
            rows.append(
                {
                    **{name: bar[name] for name in ("market", "ticker", "date")},
                    "today_close": close,
                    "daily_variation_pct": return_pct,
                    "rolling_observation": len(window_returns)
                    - window_returns.count(None),
                    "self_zscore": zscore(return_pct, window_returns, variance),
                }
            )
            returns.append(return_pct)
            prev_close = close
    for market_day in group_records(rows, "market", "date").values():
        for row in market_day:
            peers = [
                peer["daily_variation_pct"] for peer in market_day if peer is not row
            ]
            row["daily_market_zscore"] = zscore(
                row["daily_variation_pct"], peers, pvariance
            )
    return rows


def clip(returns: list[float]) -> dict:
    retained, iterations = [Fraction(str(value)) for value in returns], 0
    while True:
        avg, var = mean(retained), pvariance(retained)
        inliers = [value for value in retained if (value - avg) ** 2 <= 9 * var]
        if len(inliers) == len(retained):
            return {
                "return_count": len(returns),
                "kept_count": len(retained),
                "rounds": iterations,
                "clipped_mean": float(avg),
                "clipped_stddev": math.sqrt(var),
            }
        retained, iterations = inliers, iterations + 1


def expected_depth(size: int) -> float:
    return (
        size - 1
        if size <= 2
        else 2 * (math.log(size - 1) + 0.5772156649 - (size - 1) / size)
    )


class ReferenceForest:
    """Reference isolation forest built from one group's rows in a node table."""

    def __init__(self, nodes: list[dict]) -> None:
        self.trees = {
            tree: {node["node"]: node for node in tree_nodes}
            for tree, tree_nodes in group_records(nodes, "tree").items()
        }

    def path(self, tree: int, row: dict) -> list[dict]:
        nodes = [self.trees[tree][1]]
        while (node := nodes[-1])["feature"] in FEATURES:
            goes_right = row[node["feature"]] > node["threshold"]
            nodes.append(self.trees[tree][2 * node["node"] + goes_right])
        return nodes

    def path_length(self, row: dict) -> float:
        leaves = [self.path(tree, row)[-1] for tree in self.trees]
        lengths = [leaf["depth"] + expected_depth(leaf["row_count"]) for leaf in leaves]
        return sum(lengths) / len(lengths)

    def raw_score(self, row: dict) -> float:
        expected_length = expected_depth(self.trees[0][1]["row_count"])
        return (
            -(2 ** (-self.path_length(row) / expected_length))
            if expected_length
            else -0.5
        )

"""Default pipeline and model settings."""

from dataclasses import dataclass

# The market covered by each feed.
JSON_MARKET = "brasil"
WIDE_MARKET = "eua"
MARKETS = (JSON_MARKET, WIDE_MARKET)

# Calendar months of history to fetch, retain and train on, per market.
LOOKBACK_MONTHS = {JSON_MARKET: 3, WIDE_MARKET: 12}

# Number of preceding rows in the rolling window that each return is compared with.
ROLLING_WINDOW_SIZE = 14

# Feature columns used as model input.
FEATURES = ("daily_variation_pct", "self_zscore", "daily_market_zscore")

# Minimum absolute z-score at which the rule-based screens flag a move as unusual.
ZSCORE_THRESHOLD = 3.0


@dataclass(frozen=True)
class ForestSettings:
    """Isolation Forest hyperparameters: size, seed and the percentage of training rows to flag."""

    trees: int = 100
    sample_size: int = 256
    seed: int = 42
    contamination_pct: float = 3

    def __post_init__(self) -> None:
        if self.trees < 1 or self.sample_size < 1:
            raise ValueError("a forest needs at least one tree and one row per tree")
        if not 0 < self.contamination_pct <= 50:
            raise ValueError("contamination_pct must be above 0 and at most 50")


DEFAULT_FOREST_SETTINGS = ForestSettings()

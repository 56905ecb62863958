"""DuckDB SQL equivalents of the `features` queries, over views named after the input tables."""

from oddtape.queries.bars_sql import CURRENT, MERGED, VERSIONS, latest_versions_sql


def round_sql(expr: str) -> str:
    """Build SQL that rounds a double to 15 significant digits, then to a two-place decimal."""
    return f"round(try_cast(printf('%.14e', {expr}) AS DECIMAL(38, 18)), 2)"


def percent_change_sql(price_expr: str) -> str:
    prev_price = f"lag({price_expr}) OVER (PARTITION BY ticker ORDER BY date)"
    return round_sql(f"({price_expr} - {prev_price}) / nullif({prev_price}, 0) * 100")


CLOSE_CHANGE = percent_change_sql("close")


def returns_sql(bars: str, change: str = CLOSE_CHANGE) -> str:
    """Build a subquery for daily returns in percent and in integer basis points (`x`)."""
    return f"""(
    SELECT * EXCLUDE (pct), pct::DOUBLE AS daily_variation_pct, (pct * 100)::HUGEINT AS x FROM (
        SELECT market, ticker, date, close AS today_close,
               lag(close) OVER (PARTITION BY ticker ORDER BY date) AS yesterday_close,
               {change} AS pct
        FROM {bars}))"""


def statistics_sql(bars: str, window: int = 14, change: str = CLOSE_CHANGE) -> str:
    """Build a subquery that computes all rolling and peer statistics from integer sums."""
    return f"""(
    SELECT market, ticker, date, today_close, daily_variation_pct, n AS rolling_observation,
        s / nullif(n, 0) / 100 AS rolling_avg_variation,
        sqrt((n * q - s * s) / nullif(n * (n - 1), 0)) / 100 AS rolling_stddev_variation,
        {round_sql("(n * x - s) / sqrt(nullif(n * q - s * s, 0) * n / (n - 1))")}::DOUBLE
            AS self_zscore,
        m AS peer_count, ps / nullif(m, 0) / 100 AS peer_mean,
        (m * pq - ps * ps) / nullif(m * m, 0) / 10000 AS peer_variance,
        sqrt(peer_variance) AS peer_stddev,
        {round_sql("(m * x - ps) / sqrt(nullif(m * pq - ps * ps, 0))")}::DOUBLE
            AS daily_market_zscore
    FROM (
        SELECT *, count(x) OVER past AS n, sum(x) OVER past AS s, sum(x * x) OVER past AS q,
               count(x) OVER peers - (x IS NOT NULL)::INT AS m, sum(x) OVER peers - x AS ps,
               sum(x * x) OVER peers - x * x AS pq
        FROM {returns_sql(bars, change)}
        WINDOW peers AS (PARTITION BY market, date),
               past AS (PARTITION BY ticker ORDER BY date
                        ROWS BETWEEN {window} PRECEDING AND 1 PRECEDING)))"""


def stock_features_sql(bars: str, change: str = CLOSE_CHANGE) -> str:
    return f"""(
    SELECT market, ticker, date, today_close, daily_variation_pct, self_zscore,
           rolling_observation, daily_market_zscore
    FROM {statistics_sql(bars, change=change)})"""


def scorable_sql(features: str) -> str:
    return f"""(
    SELECT * EXCLUDE (rolling_observation) FROM {features}
    WHERE rolling_observation = 14 AND market IN ('brasil', 'eua')
      AND daily_variation_pct + self_zscore + daily_market_zscore IS NOT NULL)"""


def moments_sql(bars: str) -> str:
    return f"""
    SELECT market, date, count(*) AS bar_count, count(x) AS return_count,
           sum(x) / 100 AS return_sum, sum(x * x) / 10000 AS return_sum_squares
    FROM {returns_sql(bars)} GROUP BY ALL"""


FEATURES = stock_features_sql(CURRENT)
SCORABLE = scorable_sql(FEATURES)
IS_UNUSUAL = "abs(self_zscore) >= 3 AND abs(daily_market_zscore) >= 3"

STOCK_FEATURES = f"SELECT * FROM {FEATURES}"
DAILY_RETURNS = f"SELECT * EXCLUDE (x) FROM {returns_sql(CURRENT)}"
MARKET_DAY_MOMENTS = moments_sql(CURRENT)
MODEL_INPUT = f"SELECT * EXCLUDE (today_close) FROM {SCORABLE}"

UPDATED_FEATURES = f"""
SELECT later.*,
    CASE WHEN earlier.ticker IS NULL THEN 'new'
         WHEN later::VARCHAR = earlier::VARCHAR THEN 'same'
         ELSE 'restated' END AS change
FROM {stock_features_sql(MERGED)} AS later LEFT JOIN {FEATURES} AS earlier
  ON later.ticker = earlier.ticker AND later.date = earlier.date
"""

FEATURES_AS_OF = f"""
WITH known AS (FROM {VERSIONS} WHERE fetched_at < TIMESTAMP '2026-09-01')
SELECT earlier.*, earlier::VARCHAR != later::VARCHAR AS restated_since
FROM {stock_features_sql(latest_versions_sql("known"))} AS earlier JOIN {FEATURES} AS later
  ON later.ticker = earlier.ticker AND later.date = earlier.date
"""

TRAILING_RETURN_STATS = f"""
SELECT market, ticker, date, daily_variation_pct, rolling_observation, rolling_avg_variation,
       rolling_stddev_variation, self_zscore
FROM {statistics_sql(CURRENT)}
"""

PEER_RETURN_STATS = f"""
SELECT market, ticker, date, daily_variation_pct, peer_count, peer_mean, peer_variance,
       peer_stddev, daily_market_zscore
FROM {statistics_sql(CURRENT)}
"""

MULTI_WINDOW_ZSCORES = "SELECT * FROM " + " NATURAL JOIN ".join(
    f"""(SELECT market, ticker, date, rolling_observation AS observations_{window_size},
                self_zscore AS zscore_{window_size}
         FROM {statistics_sql(CURRENT, window_size)})"""
    for window_size in (7, 14, 28, 56)
)

SCORING_COVERAGE = f"""
WITH classed AS (
    SELECT market, ticker, date,
        CASE WHEN market NOT IN ('brasil', 'eua') THEN 1
             WHEN row_number() OVER (PARTITION BY ticker ORDER BY date) <= 15 THEN 2
             WHEN rolling_observation < 14 THEN 3
             WHEN daily_variation_pct IS NULL THEN 4
             WHEN self_zscore IS NULL THEN 5
             WHEN daily_market_zscore IS NULL THEN 6
             ELSE 7 END AS reason
    FROM {FEATURES})
SELECT market, ticker, count(*) AS bar_count, count(*) FILTER (reason = 1) AS other_market,
       count(*) FILTER (reason = 2) AS warm_up, count(*) FILTER (reason = 3) AS broken_window,
       count(*) FILTER (reason = 4) AS no_return, count(*) FILTER (reason = 5) AS flat_window,
       count(*) FILTER (reason = 6) AS no_peer_spread, count(*) FILTER (reason = 7) AS scored,
       max(date) FILTER (reason = 7) AS last_scored_date
FROM classed GROUP BY ALL
"""

UNUSUAL_MOVES = f"""
SELECT * EXCLUDE (today_close),
    row_number() OVER (PARTITION BY market ORDER BY abs(self_zscore) DESC, ticker, date) AS position
FROM {SCORABLE} WHERE {IS_UNUSUAL}
"""

DAILY_TOP_MOVERS = f"""
SELECT market, date,
    (row_number() OVER (PARTITION BY market, date
        ORDER BY abs(daily_market_zscore) DESC, abs(daily_variation_pct) DESC, ticker))::INT
        AS position,
    ticker, today_close, daily_variation_pct, self_zscore, daily_market_zscore
FROM {FEATURES} WHERE daily_market_zscore IS NOT NULL QUALIFY position <= 10
"""

MARKET_STRESS_DAYS = f"""
WITH days AS (
    SELECT market, date, count(*) AS eligible_tickers,
           count(*) FILTER (self_zscore >= 3) AS up_tickers,
           count(*) FILTER (self_zscore <= -3) AS down_tickers,
           (up_tickers + down_tickers) / eligible_tickers AS stress_share
    FROM {FEATURES} WHERE rolling_observation = 14 AND self_zscore IS NOT NULL
    GROUP BY market, date)
SELECT *, row_number() OVER (PARTITION BY market ORDER BY stress_share DESC, date) AS stress_rank
FROM days
"""

CLIPPED_MARKET_BASELINE = f"""
WITH RECURSIVE steps AS (
    SELECT market, date, count(*) AS return_count, 0 AS rounds, list(x) AS kept
    FROM {returns_sql(CURRENT)} WHERE x IS NOT NULL GROUP BY market, date
    UNION ALL
    SELECT market, date, return_count, rounds + 1, inliers FROM (
        SELECT *, [x FOR x IN kept IF (n * x - s) * (n * x - s) <= 9 * (n * q - s * s)] AS inliers
        FROM (SELECT *, len(kept) AS n, list_sum(kept) AS s, list_sum([x * x FOR x IN kept]) AS q
              FROM steps))
    WHERE len(inliers) < n)
SELECT market, date, return_count, len(kept) AS kept_count, rounds,
       list_sum(kept) / len(kept) / 100 AS clipped_mean,
       list_stddev_pop(kept::DOUBLE[]) / 100 AS clipped_stddev
FROM steps QUALIFY rounds = max(rounds) OVER (PARTITION BY market, date)
"""

MASKED_MOVES = f"""
SELECT market, ticker, date, daily_variation_pct, self_zscore, daily_market_zscore,
       {round_sql("(daily_variation_pct - clipped_mean) / nullif(clipped_stddev, 0)")}::DOUBLE
           AS clipped_zscore
FROM {SCORABLE} JOIN ({CLIPPED_MARKET_BASELINE}) USING (market, date)
WHERE abs(self_zscore) >= 3 AND abs(daily_market_zscore) < 3 AND abs(clipped_zscore) >= 3
"""

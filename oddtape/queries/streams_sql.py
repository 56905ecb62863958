"""DuckDB SQL batch queries that reproduce the final results of `streams`."""

from oddtape.queries.bars_sql import MERGED
from oddtape.queries.features_sql import FEATURES, moments_sql
from oddtape.queries.feeds_sql import RESPONSE_CTES

LOGGED_BARS_SQL = f"WITH {RESPONSE_CTES} SELECT * EXCLUDE (age, utc_day) FROM json_bars"

SELF_ZSCORES_SQL = f"""
SELECT market, ticker, date, today_close, daily_variation_pct, rolling_observation, self_zscore
FROM {FEATURES}
"""

UPDATED_MOMENTS_SQL = moments_sql(MERGED)

HOURLY_DELIVERIES_SQL = """
SELECT market, date_trunc('hour', fetched_at) AS window_start, count(*) AS deliveries,
       count(*) FILTER (bar_date < fetched_at::DATE) AS overdue,
       count(*) FILTER (bar_date IS NULL) AS undated,
       count(*) FILTER (close_price IS NULL) AS null_closes
FROM (SELECT DISTINCT * FROM stock_bars) GROUP BY ALL
"""

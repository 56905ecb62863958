"""DuckDB SQL equivalents of the `reports` queries that do not require a model."""

from oddtape.queries.features_sql import SCORABLE

FILTER_OPTIONS = f"""
SELECT market, ticker, (dense_rank() OVER (ORDER BY market))::INT AS market_position,
       row_number() OVER (PARTITION BY market ORDER BY ticker) AS ticker_position,
       min(min(date)) OVER () AS date_min, max(max(date)) OVER () AS date_max
FROM {SCORABLE} GROUP BY market, ticker
"""

PRICE_SERIES = f"""
SELECT market, ticker, date, row_number() OVER (PARTITION BY market, ticker ORDER BY date) AS point,
       today_close
FROM {SCORABLE}
"""

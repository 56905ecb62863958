"""DuckDB reference SQL for the `conform` queries, over views named after the input tables."""

from oddtape.queries.features_sql import (
    CLOSE_CHANGE,
    stock_features_sql,
    percent_change_sql,
)

_PRICES = "open_price AS open, high_price AS high, low_price AS low, close_price AS close, volume"

_BRONZE = f"""(
    SELECT feed_time::DATE AS date, * FROM (
        SELECT {_PRICES}, ticker, 'brasil' AS market,
               make_timestamp(bar_epoch * 1000000) AS feed_time, row_index, adjusted_close
        FROM bronze_json_bars
        UNION ALL
        SELECT {_PRICES}, ticker, 'eua', bar_time, row_index, adjusted_close
        FROM bronze_wide_bars))"""

_DAILY_BARS = f"""(
    SELECT * FROM {_BRONZE} WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY feed_time DESC, row_index DESC,
        close DESC NULLS LAST, market = 'eua' DESC, adjusted_close DESC NULLS LAST) = 1)"""

CONFORMED_BARS = (
    f"SELECT date, open, high, low, close, volume, ticker, market FROM {_BRONZE}"
)

# Sao Paulo has been on UTC-3 year-round since 2019.
SAO_PAULO_DATES = """
SELECT ticker, bar_epoch, make_timestamp((bar_epoch - 3 * 3600) * 1000000)::DATE AS date,
       make_timestamp(bar_epoch * 1000000)::DATE AS utc_date,
       date IS DISTINCT FROM utc_date AS shifted, close_price AS close
FROM bronze_json_bars
"""

DUPLICATE_BAR_KEYS = f"""
SELECT ticker, date, count(*) AS row_count,
       count(DISTINCT (open, high, low, close, volume)) AS distinct_bars,
       min(close) AS min_close, max(close) AS max_close
FROM {_BRONZE} WHERE date IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

FEATURES_FROM_BRONZE = f"SELECT * FROM {stock_features_sql(_DAILY_BARS)}"

_ADJUSTED_CHANGE = percent_change_sql("adjusted_close")

SPLIT_ADJUSTED_FEATURES = f"""
SELECT * FROM {stock_features_sql(_DAILY_BARS, f"coalesce({_ADJUSTED_CHANGE}, {CLOSE_CHANGE})")}
JOIN (SELECT ticker, date, {_ADJUSTED_CHANGE} IS NOT NULL AS is_adjusted FROM {_DAILY_BARS})
USING (ticker, date)
"""

SPLIT_SUSPECTS = f"""
SELECT market, ticker, date, plain::DOUBLE AS daily_variation_pct,
       adjusted::DOUBLE AS adjusted_variation_pct, (plain - adjusted)::DOUBLE AS gap_pct
FROM (SELECT *, {CLOSE_CHANGE} AS plain, {_ADJUSTED_CHANGE} AS adjusted FROM {_DAILY_BARS})
WHERE abs(plain - adjusted) >= 10
"""

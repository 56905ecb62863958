"""DuckDB reference SQL for the `bars` queries, over views named after the input tables."""


def versions_sql(table: str) -> str:
    """Build a subquery that selects bar versions from `table` with the standard column names."""
    return f"""(
    SELECT market, ticker, bar_date AS date, open_price AS open, high_price AS high,
           low_price AS low, close_price AS close, volume, bar_id, fetched_at,
           {table == "stock_bars"} AS is_stored
    FROM {table})"""


def latest_versions_sql(versions: str) -> str:
    """Build a subquery that deduplicates `versions` to the latest bar per ticker and date."""
    return f"""(
    SELECT * FROM {versions} WHERE date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date ORDER BY fetched_at DESC, bar_id DESC, is_stored DESC) = 1)"""


VERSIONS = versions_sql("stock_bars")
CURRENT = latest_versions_sql(VERSIONS)
MERGED = latest_versions_sql(
    f"(FROM {VERSIONS} UNION ALL FROM {versions_sql('bar_updates')})"
)

LATEST_VERSIONS = f"SELECT * EXCLUDE (is_stored) FROM {CURRENT}"

CURRENT_BARS = f"""
SELECT * EXCLUDE (is_stored) FROM {CURRENT}
JOIN (SELECT ticker, date, count(DISTINCT bar_id) AS version_count FROM {VERSIONS} GROUP BY ALL)
USING (ticker, date)
"""

BAR_STATUSES = f"""
SELECT DISTINCT bar_id, market, ticker, date,
    CASE WHEN date IS NULL THEN 'no_date'
         WHEN close IS NULL THEN 'no_close'
         WHEN len([p FOR p IN [open, high, low, close] IF p <= 0 OR NOT isfinite(p)]) > 0
             THEN 'bad_price'
         WHEN high < low THEN 'bad_range'
         WHEN volume < 0 THEN 'bad_volume'
         ELSE 'ok' END AS status
FROM {VERSIONS}
"""

UPSERTED_BARS = f"""
SELECT merged.* EXCLUDE (is_stored),
    CASE WHEN stored.ticker IS NULL THEN 'inserted'
         WHEN merged.is_stored THEN 'kept'
         ELSE 'updated' END AS action
FROM {MERGED} AS merged LEFT JOIN {CURRENT} AS stored USING (ticker, date)
"""

REVISION_HISTORY = f"""
WITH changes AS (
    SELECT *, (open, high, low, close, volume)::VARCHAR AS bar
    FROM (SELECT DISTINCT * FROM {VERSIONS} WHERE date IS NOT NULL)
    QUALIFY bar IS DISTINCT FROM
        lag(bar) OVER (PARTITION BY ticker, date ORDER BY fetched_at, bar_id))
SELECT ticker, date, row_number() OVER in_order AS revision, bar_id, open, high, low, close, volume,
       fetched_at AS valid_from, lead(fetched_at) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY ticker, date ORDER BY fetched_at, bar_id)
"""

RETAINED_BARS = f"""
SELECT market, ticker, date, open, high, low, close, volume FROM {CURRENT}
WHERE date <= DATE '2026-09-30' AND (market = 'eua' AND date > DATE '2025-09-30'
                                  OR market = 'brasil' AND date > DATE '2026-06-30')
"""

MISSING_TRADING_DAYS = f"""
WITH traded AS (SELECT * FROM {CURRENT} WHERE close IS NOT NULL AND isodow(date) <= 5),
neighbours AS (
    SELECT market, ticker, date AS first_date_after,
           lag(date) OVER (PARTITION BY market, ticker ORDER BY date) AS last_date_before
    FROM traded)
SELECT market, ticker, last_date_before, first_date_after, count(*) AS missing_days
FROM neighbours JOIN (SELECT DISTINCT market, date FROM traded) USING (market)
WHERE date > last_date_before AND date < first_date_after
GROUP BY ALL
"""

STALE_PRICE_RUNS = f"""
WITH runs AS (
    SELECT *, max(date) OVER (PARTITION BY ticker) AS last_date,
           row_number() OVER (PARTITION BY ticker ORDER BY date)
               - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS run
    FROM {CURRENT})
SELECT arg_min(market, date) AS market, ticker, min(date) AS start_date, max(date) AS end_date,
       count(*) AS bar_count, close, max(date) = max(last_date) AS ongoing
FROM runs WHERE close IS NOT NULL GROUP BY ticker, close, run HAVING count(*) >= 15
"""

ARRIVAL_LAG = f"""
WITH bars AS (
    SELECT market, ticker, date, min(fetched_at)::DATE - date AS first_lag,
           max(fetched_at)::DATE - date AS last_lag, count(DISTINCT [close]) AS closes
    FROM {VERSIONS} WHERE date IS NOT NULL GROUP BY market, ticker, date)
SELECT market, date, count(*) AS bar_count, count(*) FILTER (first_lag > 0) AS late_bars,
       count(*) FILTER (closes > 1) AS corrected_bars, max(first_lag)::INT AS max_first_lag,
       max(last_lag)::INT AS max_last_lag
FROM bars GROUP BY ALL
"""

PRICE_SPIKES = f"""
WITH neighbours AS (
    SELECT market, ticker, date, lag(close) OVER by_date AS previous_close, close,
           lead(close) OVER by_date AS next_close
    FROM {CURRENT} WHERE close > 0 AND isfinite(close)
    WINDOW by_date AS (PARTITION BY ticker ORDER BY date)
    QUALIFY previous_close + next_close IS NOT NULL)
SELECT *, IF(close > next_close, 'up', 'down') AS direction FROM neighbours
WHERE close >= 5 * greatest(previous_close, next_close)
   OR 5 * close <= least(previous_close, next_close)
"""

"""DuckDB SQL equivalents of the `feeds` queries, over views named after the input tables."""

from oddtape.queries.features_sql import stock_features_sql, scorable_sql


def _json_field_sql(key: str, sql_type: str) -> str:
    is_number = f"json_type(bar, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN try_cast(bar ->> '$.{key}' AS {sql_type}) END"


def _cell_sql(field: str, sql_type: str) -> str:
    return f"try_cast(arg_min(cell, place) FILTER (field = '{field}') AS {sql_type})"


_MENTION_CTES = """
lists AS (SELECT list_id, payload FROM ticker_lists WHERE json_valid(payload)),
mentions AS (
    SELECT * FROM (
        SELECT list_id, entry.key AS market, unnest(entry.value) AS ticker FROM (
            SELECT list_id,
                   unnest(map_entries(try_cast(try_cast(payload AS JSON) AS MAP(TEXT, TEXT[]))))
                       AS entry
            FROM lists))
    WHERE ticker != '')"""

RESPONSE_CTES = f"""
responses AS (
    SELECT *, json_extract(document, '$.results[0].data.historicalDataPrice[*]') AS bars FROM (
        SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS document
        FROM feed_responses)),
usable AS (
    SELECT *,
        row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, response_id DESC) AS age
    FROM responses WHERE len(bars) > 0),
json_bars AS (
    SELECT response_id, index, ticker, fetched_at, {_json_field_sql("date", "BIGINT")} AS date,
           {_json_field_sql("open", "DOUBLE")} AS open, {_json_field_sql("high", "DOUBLE")} AS high,
           {_json_field_sql("low", "DOUBLE")} AS low, {_json_field_sql("close", "DOUBLE")} AS close,
           {_json_field_sql("volume", "BIGINT")} AS volume,
           {_json_field_sql("adjustedClose", "DOUBLE")} AS adjusted_close,
           age, make_timestamp(date * 1000000)::DATE AS utc_day
    FROM (SELECT response_id, ticker, fetched_at, age, unnest(bars) AS bar,
                 generate_subscripts(bars, 1) - 1 AS index
          FROM usable))"""

_DOWNLOAD_CTES = rf"""
files AS (
    SELECT download_id, fetched_at, regexp_split_to_array(payload, '\r?\n') AS texts,
           string_split(texts[1], ',') AS titles
    FROM panel_downloads),
lines AS (
    SELECT download_id, index, string_split(text, ',') AS cells,
           len(cells) = width AND regexp_full_match(cells[1], '\d{{4}}-\d\d-\d\d')
               AND try_cast(cells[1] AS DATE) IS NOT NULL AS is_valid
    FROM (SELECT download_id, len(titles) AS width, unnest(texts) AS text,
                 generate_subscripts(texts, 1) AS index
          FROM files)
    WHERE index > 1 AND text != ''),
titles AS (
    SELECT download_id, fetched_at, place, lower(split_part(title, '_', 1)) AS field,
           title[strpos(title, '_') + 1:] AS ticker
    FROM (SELECT download_id, fetched_at, unnest(titles) AS title,
                 generate_subscripts(titles, 1) AS place
          FROM files)
    WHERE place > 1 AND contains(title, '_')),
wide_bars AS (
    SELECT download_id, fetched_at, index, date, ticker, {_cell_sql("open", "DOUBLE")} AS open,
           {_cell_sql("high", "DOUBLE")} AS high, {_cell_sql("low", "DOUBLE")} AS low,
           {_cell_sql("close", "DOUBLE")} AS close, {_cell_sql("volume", "BIGINT")} AS volume,
           {_cell_sql("adj close", "DOUBLE")} AS adjusted_close
    FROM titles JOIN (
        SELECT download_id, index, try_cast(cells[1] AS TIMESTAMP) AS date, unnest(cells) AS cell,
               generate_subscripts(cells, 1) AS place
        FROM lines WHERE is_valid) USING (download_id, place)
    GROUP BY download_id, fetched_at, index, date, ticker)"""

_JSON_BRONZE_CTE = """
json_bronze AS (
    SELECT * FROM json_bars
    WHERE age = 1 AND ticker IN (SELECT ticker FROM mentions WHERE market = 'brasil'))"""

_WIDE_BRONZE_CTE = """
wide_bronze AS (
    SELECT * FROM wide_bars WHERE ticker IN (SELECT ticker FROM mentions WHERE market = 'eua')
    QUALIFY rank() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, download_id DESC) = 1)"""

REFRESH_CTES = f"""
{_MENTION_CTES}, {RESPONSE_CTES}, {_DOWNLOAD_CTES}, {_JSON_BRONZE_CTE}, {_WIDE_BRONZE_CTE},
silver AS (
    SELECT utc_day AS date, open, high, low, close, volume, ticker, 'brasil' AS market, index
    FROM json_bronze
    UNION ALL
    SELECT date::DATE, open, high, low, close, volume, ticker, 'eua', index FROM wide_bronze),
daily_bars AS (
    SELECT * FROM silver WHERE date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date ORDER BY market = 'eua' DESC, index DESC) = 1),
features AS {stock_features_sql("daily_bars")},
scorable AS {scorable_sql("features")}"""

REFRESHED_FEATURES = f"WITH {REFRESH_CTES} SELECT * FROM features"

TICKER_UNIVERSE = f"""
WITH {_MENTION_CTES}
SELECT market, ticker, count(DISTINCT list_id) AS list_count, count(*) AS mention_count,
       ticker IN (SELECT ticker FROM mentions GROUP BY ticker HAVING count(DISTINCT market) > 1)
           AS in_several_markets
FROM mentions GROUP BY market, ticker
"""

UNIVERSE_COVERAGE = f"""
WITH {_MENTION_CTES}, {RESPONSE_CTES}, {_DOWNLOAD_CTES},
wanted AS (
    SELECT DISTINCT market, ticker, true AS is_listed FROM mentions
    WHERE market IN ('brasil', 'eua')),
delivered AS (
    SELECT 'brasil' AS market, ticker, count(*) AS times, max(fetched_at) AS last_fetched_at
    FROM usable GROUP BY ticker
    UNION ALL
    SELECT 'eua', ticker, count(DISTINCT download_id), max(fetched_at)
    FROM wide_bars GROUP BY ticker)
SELECT market, ticker,
    CASE WHEN is_listed IS NULL THEN 'unlisted' WHEN times IS NULL THEN 'missing' ELSE 'ok' END
        AS status,
    coalesce(times, 0) AS deliveries, last_fetched_at
FROM wanted FULL JOIN delivered USING (market, ticker)
"""

RESPONSE_AUDIT = rf"""
WITH {RESPONSE_CTES}
SELECT response_id, ticker, http_status,
    CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'no_payload'
         WHEN document IS NULL THEN 'not_json'
         WHEN coalesce(json_array_length(document, '$.results'), 0) = 0 THEN 'no_results'
         WHEN coalesce(len(bars), 0) = 0 THEN 'no_bars'
         ELSE 'ok' END AS outcome,
    coalesce(len(bars), 0) AS bar_count,
    coalesce(len([bar FOR bar IN bars IF (bar ->> '$.close') IS NULL]), 0) AS null_close_count,
    first_date, last_date
FROM responses LEFT JOIN (
    SELECT response_id, min(utc_day) AS first_date, max(utc_day) AS last_date
    FROM json_bars GROUP BY ALL) USING (response_id)
"""

DOWNLOAD_AUDIT = f"""
WITH {_DOWNLOAD_CTES}
SELECT download_id,
    (SELECT count(DISTINCT ticker) FROM titles WHERE download_id = f.download_id) AS ticker_count,
    (SELECT count(*) FROM lines WHERE download_id = f.download_id AND is_valid) AS valid_lines,
    (SELECT count(*) FROM lines WHERE download_id = f.download_id AND NOT is_valid) AS bad_lines,
    download_id NOT IN (SELECT download_id FROM wide_bars) AS is_empty,
    (SELECT count(DISTINCT ticker)
     FROM titles ANTI JOIN (FROM wide_bars WHERE close IS NOT NULL) USING (download_id, ticker)
     WHERE download_id = f.download_id) AS tickers_without_close,
    download_id IN (SELECT download_id FROM titles WHERE field = 'adj close') AS has_adjusted_close,
    (SELECT count(*) FROM titles WHERE download_id = f.download_id
       AND field NOT IN ('open', 'high', 'low', 'close', 'volume', 'adj close')) AS unknown_columns
FROM files AS f
"""

REFETCH_DIFFERENCES = f"""
WITH {RESPONSE_CTES},
days AS (
    SELECT ticker, utc_day AS date, age, close, (open, high, low, close, volume)::VARCHAR AS bar
    FROM json_bars WHERE utc_day IS NOT NULL AND ticker IN (SELECT ticker FROM usable WHERE age = 2)
    QUALIFY index = max(index) OVER (PARTITION BY response_id, utc_day))
SELECT ticker, date,
    CASE WHEN older.bar IS NULL THEN 'added' WHEN newer.bar IS NULL THEN 'dropped' ELSE 'changed'
    END AS change,
    older.close AS old_close, newer.close AS new_close
FROM (FROM days WHERE age = 2) AS older FULL JOIN (FROM days WHERE age = 1) AS newer
USING (ticker, date)
WHERE older.bar IS DISTINCT FROM newer.bar
"""

JSON_FEED_BARS = f"""
WITH {_MENTION_CTES}, {RESPONSE_CTES}, {_JSON_BRONZE_CTE}
SELECT ticker, index, date, open, high, low, close, volume, adjusted_close FROM json_bronze
"""

WIDE_FEED_BARS = f"""
WITH {_MENTION_CTES}, {_DOWNLOAD_CTES}, {_WIDE_BRONZE_CTE}
SELECT date, ticker, open, high, low, close, volume, adjusted_close FROM wide_bronze
"""

"""SQL queries that reference the warehouse layers by table name."""

from pyspark.sql import DataFrame, SparkSession

from oddtape import tables
from oddtape.plans import gold, silver
from oddtape.settings import ROLLING_WINDOW_SIZE
from oddtape.sources.inputs import read_versions
from oddtape.sources.warehouse import Warehouse

# Spark SQL: per market-day, count the bars with a full rolling window, a score and an anomaly flag.
DAILY_FUNNEL = f"""
SELECT bars.market, bars.date, count(*) AS bar_count, max(bars.fetched_at) AS last_fetched_at,
       count_if(features.rolling_observation = {ROLLING_WINDOW_SIZE}) AS warm_rows,
       count(scores.ticker) AS report_rows,
       count_if(scores.anomaly_flag = -1) AS anomalies
FROM silver.all_stocks AS bars
LEFT JOIN gold.stock_features AS features
       ON features.ticker = bars.ticker AND features.date = bars.date
LEFT JOIN gold.isolation_forest AS scores
       ON scores.ticker = bars.ticker AND scores.date = bars.date AND features.ticker IS NOT NULL
GROUP BY bars.market, bars.date
"""


def query_stored_layers(
    spark: SparkSession, source: str, sql: str = DAILY_FUNNEL
) -> DataFrame:
    """Run `sql` on bars, features and scores before (`edition` 1) and after (2) the updates."""
    warehouse = Warehouse.temporary(spark)

    def rebuild_gold_and_query(edition: int) -> DataFrame:
        gold.store_features(warehouse, warehouse.read(tables.CURRENT_BARS))
        gold.detect_anomalies(warehouse)
        return warehouse.query(sql).selectExpr(f"{edition} AS edition", "*")

    silver.store_current_bars(warehouse, read_versions(spark, source))
    initial_result = rebuild_gold_and_query(1)
    silver.upsert_bars(warehouse, read_versions(spark, source, tables.BAR_UPDATES))
    return initial_result.unionByName(rebuild_gold_and_query(2))

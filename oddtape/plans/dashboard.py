"""Publish the dashboard views."""

from dataclasses import replace

from pyspark.sql import DataFrame

from oddtape import tables
from oddtape.execution.parallel import run_in_parallel
from oddtape.execution.scratch import materialize
from oddtape.operators import report
from oddtape.operators.report import DEFAULT_FILTER, ReportFilter
from oddtape.sources.store import Store


def publish_report(
    store: Store, report_filter: ReportFilter = DEFAULT_FILTER
) -> DataFrame:
    """Join the stored features and scores once, write one table per view, and return the joined rows.

    The summary and the filter options cover all rows. `report_filter` applies only to the price
    series, the anomaly markers and the ranking.
    """
    joined = report.join_report(
        store.read(tables.STOCK_FEATURES), store.read(tables.SCORES)
    )
    full_report = materialize(joined, partition_by="market")
    ticker_counts = report.count_by_ticker(full_report)
    if report_filter.market is None:
        report_filter = replace(
            report_filter, market=min(ticker_counts.metrics["markets"], default="")
        )
    filtered_report = report.select(full_report, report_filter)

    def publish_anomalies() -> None:
        store.replace(tables.REPORT_RANKING, report.rank_anomalies(filtered_report))
        store.replace(tables.REPORT_MARKERS, store.read(tables.REPORT_RANKING))

    run_in_parallel(
        store.spark,
        lambda: store.replace(
            tables.REPORT_SUMMARY, report.build_summary_from_counts(ticker_counts.rows)
        ),
        lambda: store.replace(
            tables.REPORT_OPTIONS,
            report.build_filter_options_from_counts(ticker_counts),
        ),
        lambda: store.replace(
            tables.REPORT_SERIES, report.price_series(filtered_report)
        ),
        publish_anomalies,
    )
    return full_report

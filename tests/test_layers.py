"""SQL over the stored layers and post-anomaly returns, checked against plain Python."""

from collections import Counter, defaultdict
from statistics import median

from oddtape.queries import bars_sql, features_sql
from oddtape.queries.layers import query_stored_layers
from oddtape.queries.reports import returns_after_anomalies
from oddtape.settings import FEATURES, MARKETS
from tests.brute_force import round2
from tests.support import (
    assert_rows_equal,
    index_by_ticker_day,
    group_records,
    project,
    collect_records,
    run_sql,
)


def test_each_edition_is_queried_from_its_own_tables(spark, odd_source, verdicts):
    queries_by_edition = {
        1: (bars_sql.LATEST_VERSIONS, features_sql.STOCK_FEATURES),
        2: (bars_sql.UPSERTED_BARS, features_sql.UPDATED_FEATURES),
    }
    expected = []
    for edition, (bars_query, features_query) in queries_by_edition.items():
        features = group_records(run_sql(odd_source, features_query), "market", "date")
        for key, bars in group_records(
            run_sql(odd_source, bars_query), "market", "date"
        ).items():
            full_window_rows = [
                row for row in features[key] if row["rolling_observation"] == 14
            ]
            complete_count = sum(
                None not in map(row.get, FEATURES) for row in full_window_rows
            )
            expected.append(
                {
                    **dict(
                        edition=edition, market=key[0], date=key[1], bar_count=len(bars)
                    ),
                    "last_fetched_at": max(bar["fetched_at"] for bar in bars),
                    "warm_rows": len(full_window_rows),
                    "report_rows": complete_count if key[0] in MARKETS else 0,
                }
            )
    actual = collect_records(query_stored_layers(spark, odd_source))
    assert_rows_equal(project(actual, list(expected[0])), expected)
    anomaly_counts = Counter(
        (row["market"], row["date"]) for row in verdicts if row["anomaly_flag"] < 0
    )
    for row in group_records(actual, "edition")[1]:
        assert row["anomalies"] == anomaly_counts[row["market"], row["date"]]


def test_forward_returns_after_anomalies_match_reference(spark, odd_source, verdicts):
    bars = sorted(
        run_sql(odd_source, bars_sql.LATEST_VERSIONS), key=lambda bar: bar["date"]
    )
    scored_by_key = index_by_ticker_day(verdicts)
    cohorts = defaultdict(lambda: {"scored": [], "flagged": []})
    for history in group_records(bars, "ticker").values():
        for horizon in (1, 5, 20):
            for bar, future_bar in zip(history, history[horizon:]):
                row = scored_by_key.get((bar["ticker"], bar["date"]))
                if row and bar["close"] and future_bar["close"] is not None:
                    daily_return = row["daily_variation_pct"]
                    direction = (
                        "rise"
                        if daily_return > 0
                        else "fall" if daily_return < 0 else "flat"
                    )
                    forward_return = round2(
                        (future_bar["close"] - bar["close"]) / bar["close"] * 100
                    )
                    for name in ("scored", "flagged")[: 1 + (row["anomaly_flag"] < 0)]:
                        cohorts[row["market"], direction, horizon][name].append(
                            forward_return
                        )
    expected = [dict(zip(("market", "direction", "horizon"), key)) for key in cohorts]
    for row, returns in zip(expected, cohorts.values()):
        for name, values in returns.items():
            row[f"{name}_rows"], row[f"{name}_gains"] = len(values), sum(
                v > 0 for v in values
            )
            row[f"{name}_median"] = median(values) if values else None
    assert_rows_equal(
        returns_after_anomalies(spark, odd_source), expected, tolerance=1e-12
    )

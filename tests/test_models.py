"""Isolation forest queries, each recomputed in plain Python from the fitted tree nodes."""

import math
from datetime import date
from statistics import mean, median

import numpy as np
import pytest

from oddtape import tables
from oddtape.execution.sizing import BROADCAST_ROWS_SETTING
from oddtape.operators import detection, diagnostics, forest
from oddtape.operators.features import MODEL_COLUMNS
from oddtape.queries import bars_sql, features_sql, models, streams
from oddtape.settings import FEATURES, ForestSettings
from tests import made_up
from tests.brute_force import ReferenceForest
from tests.support import (
    assert_rows_equal,
    index_by_ticker_day,
    day,
    make_df,
    group_records,
    write_input_file,
    project,
    collect_records,
    run_sql,
    session_setting,
)

TOLERANCE = 1e-7
SMALL_FOREST_SETTINGS = ForestSettings(trees=10, sample_size=32)


def make_model_input_df(spark, rows):
    schema = ", ".join(tables.SCORES.schema.split(", ")[: len(MODEL_COLUMNS)])
    return make_df(
        spark, schema, [[row[name] for name in MODEL_COLUMNS] for row in rows]
    )


def with_expected_score(row, raw_score, offset):
    score = raw_score - offset
    return {**row, "anomaly_score": score, "anomaly_flag": -1 if score < -1e-12 else 1}


def expected_flag_count(row_count: int) -> int:
    return math.ceil(3 * (row_count - 1) / 100)


@pytest.fixture(scope="module")
def inputs(odd_source):
    return run_sql(odd_source, features_sql.MODEL_INPUT)


@pytest.fixture(scope="module")
def forests(spark, odd_source):
    nodes_by_market = group_records(
        collect_records(models.forest_fit(spark, odd_source)), "market"
    )
    return {market: ReferenceForest(nodes) for market, nodes in nodes_by_market.items()}


@pytest.fixture(scope="module")
def raw_scores(inputs, forests):
    return {
        market: [forests[market].raw_score(row) for row in rows]
        for market, rows in group_records(inputs, "market").items()
    }


@pytest.fixture(scope="module")
def judge(forests, raw_scores):
    offsets = {
        market: np.percentile(scores, 3) for market, scores in raw_scores.items()
    }
    return lambda row: with_expected_score(
        row, forests[row["market"]].raw_score(row), offsets[row["market"]]
    )


def test_each_tree_has_valid_splits_for_its_training_sample(
    spark, odd_source, inputs, forests
):
    sample_sizes = {
        market: min(len(rows), 256)
        for market, rows in group_records(inputs, "market").items()
    }
    assert sample_sizes["brasil"] < sample_sizes["eua"] == 256
    samples = group_records(
        collect_records(models.forest_training_samples(spark, odd_source)),
        "market",
        "tree",
    )
    assert set(samples) == {
        (market, tree) for market in sample_sizes for tree in range(100)
    }
    inputs_by_key = index_by_ticker_day(inputs)
    for (market, tree), rows in samples.items():
        assert len(index_by_ticker_day(rows)) == sample_sizes[market]
        assert project(rows, MODEL_COLUMNS) == [
            inputs_by_key[key] for key in index_by_ticker_day(rows)
        ]
        nodes = forests[market].trees[tree]
        rows_by_node = {node_id: [] for node_id in nodes}
        for row in rows:
            for node in forests[market].path(tree, row):
                rows_by_node[node["node"]].append(row)
        for node_id, node in nodes.items():
            assert node["row_count"] == len(rows_by_node[node_id]) > 0
            assert node["depth"] == node_id.bit_length() - 1
            can_split = len(group_records(rows_by_node[node_id], *FEATURES)) > 1
            if can_split and node["depth"] < math.ceil(math.log2(sample_sizes[market])):
                values = [row[node["feature"]] for row in rows_by_node[node_id]]
                assert min(values) <= node["threshold"] < max(values)
            else:
                assert node["feature"] is None and node["threshold"] is None


def test_large_group_is_sampled_uniformly_via_small_candidate_pool(spark):
    df = spark.range(200_000).selectExpr(
        "'eua' AS market",
        "string(id DIV 4) AS ticker",
        "date_add(DATE '2026-01-01', int(id % 4)) AS date",
        *(f"double(id) AS {name}" for name in FEATURES),
    )
    sampled_ids = (
        forest.sample_training_rows(df, ["market"]).toArrow()["self_zscore"].to_numpy()
    )
    assert np.histogram(sampled_ids, 10, (0, 200_000))[0] == pytest.approx(
        2_560, abs=200
    )
    assert len(set(sampled_ids)) == pytest.approx(
        200_000 * (1 - (1 - 256 / 200_000) ** 100), rel=0.01
    )


def test_path_scores(spark, odd_source, inputs, forests):
    expected = [
        {
            **row,
            "mean_path_length": forests[row["market"]].path_length(row),
            "raw_score": forests[row["market"]].raw_score(row),
        }
        for row in inputs
    ]
    assert_rows_equal(models.forest_path_scores(spark, odd_source), expected, TOLERANCE)


def test_flags_lowest_three_percent_of_scores_per_market(verdicts, inputs, judge):
    assert_rows_equal(verdicts, list(map(judge, inputs)), TOLERANCE)
    for rows in group_records(verdicts, "market").values():
        assert sum(row["anomaly_flag"] == -1 for row in rows) == expected_flag_count(
            len(rows)
        )


def test_scores_are_independent_of_row_order_partitioning_and_broadcast(
    spark, inputs, verdicts
):
    with session_setting(spark, BROADCAST_ROWS_SETTING, "0"):
        _, actual_df = detection.train(
            make_model_input_df(spark, inputs[::-1]).repartition(7)
        )
        assert index_by_ticker_day(collect_records(actual_df)) == index_by_ticker_day(
            verdicts
        )


def test_degenerate_markets(spark):
    rng = np.random.default_rng(0)
    markets = {
        "single": [[1, 2, 3]],
        "identical": [[1, 2, 3]] * 50,
        "exact place": rng.normal(size=(101, 3)),
        "planted": [
            [40, 40, 40],
            [-50, 30, 9],
            [9, -60, -30],
            *rng.normal(size=(97, 3)),
        ],
    }
    rows = [
        dict(zip(MODEL_COLUMNS, [market, market, day(day_offset), *map(float, point)]))
        for market, points in markets.items()
        for day_offset, point in enumerate(points)
    ]
    detector, scored = detection.train(make_model_input_df(spark, rows))
    scored = group_records(
        sorted(collect_records(scored), key=lambda row: row["anomaly_score"]), "market"
    )
    inliers = scored["single"] + scored["identical"]
    assert {(row["anomaly_score"], row["anomaly_flag"]) for row in inliers} == {(0, 1)}
    assert [row["anomaly_flag"] for row in scored["exact place"][:4]] == [-1, -1, -1, 1]
    assert scored["exact place"][3]["anomaly_score"] == 0
    flagged_dates = {
        row["date"] for row in scored["planted"] if row["anomaly_flag"] == -1
    }
    assert flagged_dates == {day(0), day(1), day(2)}
    assert detector.detect(
        make_model_input_df(spark, [{**rows[0], "market": "unknown"}])
    ).isEmpty()


def test_empty_input_returns_no_scores(spark):
    assert detection.train(make_model_input_df(spark, []))[1].isEmpty()


def test_thresholds(spark, odd_source, raw_scores):
    expected = [
        {
            "market": market,
            "contamination_pct": percent,
            "row_count": len(scores),
            "score_offset": np.percentile(scores, percent),
            "flagged_count": math.ceil((len(scores) - 1) * percent / 100),
        }
        for market, scores in raw_scores.items()
        for percent in (1, 3, 5, 10)
    ]
    assert_rows_equal(
        models.contamination_thresholds(spark, odd_source), expected, TOLERANCE
    )


def test_approximate_threshold(spark, odd_source, raw_scores):
    estimates = group_records(
        collect_records(models.approx_contamination_threshold(spark, odd_source)),
        "market",
    )
    for market, scores in raw_scores.items():
        (actual,) = estimates[market]
        count, offset = len(scores), actual["score_offset"]
        assert actual["row_count"] == count
        assert actual["rows_below"] == sum(s < offset - TOLERANCE for s in scores)
        assert actual["rows_below"] <= 0.031 * count + 1
        assert actual["rows_at_or_below"] == sum(
            s <= offset + TOLERANCE for s in scores
        )
        assert actual["rows_at_or_below"] >= 0.029 * count - 1


@pytest.mark.parametrize(
    "query", [models.score_new_bars, streams.stream_anomaly_alerts]
)
def test_new_rows_are_scored_with_saved_models(spark, odd_source, inputs, judge, query):
    merged_sql = features_sql.scorable_sql(
        features_sql.stock_features_sql(bars_sql.MERGED)
    )
    after = index_by_ticker_day(run_sql(odd_source, f"FROM {merged_sql}"))
    before = index_by_ticker_day(inputs)
    new_rows = project(
        [after[key] for key in after.keys() - before.keys()], MODEL_COLUMNS
    )
    assert new_rows
    assert_rows_equal(query(spark, odd_source), list(map(judge, new_rows)), TOLERANCE)


def test_each_month_is_scored_by_forest_trained_on_its_lookback(spark, inputs):
    lookback_months = {"eua": 2, "brasil": 1}
    rows_with_month = [{**row, "month": row["date"].replace(day=1)} for row in inputs]
    rows_by_month = group_records(rows_with_month, "market", "month")
    training_rows = [
        {**row, "month": month}
        for market, month in rows_by_month
        for row in inputs
        if row["market"] == market
        and 1 <= month.month - row["date"].month <= lookback_months[market]
    ]
    schema = f"{make_model_input_df(spark, []).schema.toDDL().lower()}, month date"
    model = forest.fit(
        make_df(spark, schema, map(dict.values, training_rows)),
        ["market", "month"],
        SMALL_FOREST_SETTINGS,
    )
    nodes = group_records(collect_records(model.nodes), "market", "month")
    expected = []
    for key, rows in group_records(training_rows, "market", "month").items():
        reference_forest = ReferenceForest(nodes[key])
        offset = np.percentile(list(map(reference_forest.raw_score, rows)), 3)
        expected += [
            with_expected_score(
                {**row, "training_rows": len(rows)},
                reference_forest.raw_score(row),
                offset,
            )
            for row in project(rows_by_month[key], MODEL_COLUMNS)
        ]
    actual_df = diagnostics.walk_forward(
        make_model_input_df(spark, inputs), SMALL_FOREST_SETTINGS, lookback_months
    )
    assert_rows_equal(actual_df, expected, TOLERANCE)


def test_backtest_has_no_lookahead_bias(spark, odd_source, inputs):
    def filter_before_may(rows):
        return [row for row in rows if row["date"] < date(2026, 5, 1)]

    with_future = filter_before_may(
        collect_records(models.walk_forward_detection(spark, odd_source))
    )
    without_future = collect_records(
        diagnostics.walk_forward(make_model_input_df(spark, filter_before_may(inputs)))
    )
    assert without_future and index_by_ticker_day(with_future) == index_by_ticker_day(
        without_future
    )


def test_refit_compares_two_full_runs(spark, odd_source, tmp_path, verdicts):
    for rows in made_up.make_edge_case_versions():
        write_input_file(tmp_path, tables.STOCK_BARS, rows)
    before = index_by_ticker_day(verdicts)
    after = index_by_ticker_day(
        collect_records(models.detect_anomalies(spark, str(tmp_path)))
    )
    change_labels = {
        (1, -1): "raised",
        (-1, 1): "cleared",
        (1, 1): "same",
        (-1, -1): "same",
    }
    expected = []
    for key in before.keys() | after.keys():
        old, new = before.get(key, {}), after.get(key, {})
        expected.append(
            {
                **project([new or old], ["market", "ticker", "date"])[0],
                "presence": (
                    "both" if old and new else "only_before" if old else "only_after"
                ),
                "flag_before": old.get("anomaly_flag"),
                "score_before": old.get("anomaly_score"),
                "flag_after": new.get("anomaly_flag"),
                "score_after": new.get("anomaly_score"),
                "change": change_labels.get(
                    (old.get("anomaly_flag"), new.get("anomaly_flag"))
                ),
            }
        )
    assert len(group_records(expected, "presence")) == 3
    assert_rows_equal(models.refit_flag_changes(spark, odd_source), expected)


def test_seed_stability_summarizes_separate_runs(spark, odd_source, inputs, verdicts):
    runs = [index_by_ticker_day(verdicts)] + [
        index_by_ticker_day(
            collect_records(
                detection.train(
                    make_model_input_df(spark, inputs), ForestSettings(seed=seed)
                )[1]
            )
        )
        for seed in (43, 44)
    ]
    assert runs[0] != runs[1] != runs[2]
    expected = []
    for row in project(inputs, ["market", "ticker", "date"]):
        scores = [run[row["ticker"], row["date"]]["anomaly_score"] for run in runs]
        score_stats = {
            "min_score": min(scores),
            "mean_score": mean(scores),
            "max_score": max(scores),
        }
        expected.append(
            {**row, "votes": sum(score < 0 for score in scores), **score_stats}
        )
    assert_rows_equal(
        models.forest_seed_stability(spark, odd_source, (42, 43, 44)), expected, 1e-15
    )


def test_per_ticker_forests_match_fit_grouped_by_ticker(spark, odd_source, inputs):
    nodes = group_records(
        collect_records(
            forest.fit(make_model_input_df(spark, inputs), ["ticker"]).nodes
        ),
        "ticker",
    )
    expected = []
    for ticker, rows in group_records(inputs, "ticker").items():
        scores = list(map(ReferenceForest(nodes[ticker]).raw_score, rows))
        expected += [
            with_expected_score(
                {**row, "training_rows": len(rows)}, score, np.percentile(scores, 3)
            )
            for row, score in zip(rows, scores)
        ]
    assert_rows_equal(models.per_ticker_forests(spark, odd_source), expected, TOLERANCE)


def test_attribution(spark, odd_source, verdicts, forests):
    expected = []
    for market, rows in group_records(verdicts, "market").items():
        score = forests[market].raw_score
        medians = {name: median(row[name] for row in rows) for name in FEATURES}
        flagged_rows = [row for row in rows if row["anomaly_flag"] == -1]
        for row in project(flagged_rows, [*MODEL_COLUMNS, "anomaly_score"]):
            effects = [
                score({**row, name: medians[name]}) - score(row) for name in FEATURES
            ]
            effects_by_column = dict(
                zip(("return_effect", "self_effect", "market_effect"), effects)
            )
            expected.append(
                {
                    **row,
                    **effects_by_column,
                    "main_feature": FEATURES[np.argmax(effects)],
                }
            )
    assert_rows_equal(
        models.anomaly_feature_attribution(spark, odd_source), expected, TOLERANCE
    )


def test_rule_agreement(spark, odd_source, verdicts):
    rule_rows_by_market = group_records(
        run_sql(odd_source, features_sql.UNUSUAL_MOVES), "market"
    )
    expected = []
    for market, rows in group_records(verdicts, "market").items():
        rule_keys = set(index_by_ticker_day(rule_rows_by_market[market]))
        forest_keys = set(
            index_by_ticker_day(row for row in rows if row["anomaly_flag"] == -1)
        )
        expected.append(
            {
                "market": market,
                "scored_rows": len(rows),
                "rule_rows": len(rule_keys),
                "forest_rows": len(forest_keys),
                "both_rows": len(rule_keys & forest_keys),
                "jaccard": len(rule_keys & forest_keys) / len(rule_keys | forest_keys),
            }
        )
    assert_rows_equal(models.forest_rule_agreement(spark, odd_source), expected)

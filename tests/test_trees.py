"""Tests for the NumPy isolation forest kernels: sampling, tree building and scoring."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddtape.kernels.trees import (
    LEAF,
    Forest,
    draw_sample_indices,
    expected_depth,
    build_trees,
    draw_split_randoms,
    training_scores,
)

VALUES_STRATEGY = st.sampled_from(
    [0.0, 5e-324, 1.0, np.nextafter(1, 2), -1e308, 1e308]
) | st.floats(-9, 9)


def fit_test_forest(points, seed, trees=100):
    rng = np.random.default_rng(seed)
    sample_indices = draw_sample_indices(len(points), trees, 256, rng)
    return build_trees(
        rng.permutation(points),
        sample_indices,
        draw_split_randoms(sample_indices, 3, rng),
    )


def test_expected_depths():
    actual = expected_depth(np.array([1, 2, 3, 256]))
    assert actual == pytest.approx([0, 1, 1.207392, 10.244771], abs=1e-6)


@pytest.mark.parametrize("rows", [1, 256, 257, 5_000, 60_000, 10**12])
def test_sample_overlap_matches_independent_sampling(rows):
    sample_indices = draw_sample_indices(rows, 100, 256, np.random.default_rng(0))
    sample_size = min(rows, 256)
    assert [len(set(tree_sample)) for tree_sample in sample_indices] == [
        sample_size
    ] * 100
    assert sample_indices.max() < min(rows, 25_600)
    assert len(np.unique(sample_indices)) == pytest.approx(
        rows * (1 - (1 - sample_size / rows) ** 100), rel=0.02
    )


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(
        st.tuples(VALUES_STRATEGY, VALUES_STRATEGY, VALUES_STRATEGY),
        min_size=1,
        max_size=40,
    ),
    st.integers(0, 9),
)
def test_grid_lookup_path_lengths_match_tree_traversal(rows, seed):
    points = np.array(rows)
    nodes = fit_test_forest(points, seed, trees=7)
    assert nodes["row_count"].min() >= 1
    assert nodes["row_count"][nodes["feature"] == LEAF].sum() == 7 * len(points)
    boundary_values = np.append(nodes["threshold"][nodes["feature"] != LEAF], points)
    query_points = np.random.default_rng(seed).choice(boundary_values, (2_500, 3))
    grid_lengths = Forest(nodes, grid_budget=10**6).path_lengths(query_points)
    assert np.array_equal(grid_lengths, Forest(nodes).path_lengths(query_points))


@pytest.mark.parametrize("rows", [1, 2, 40, 256, 300, 1_100])
@pytest.mark.parametrize("decimals", [0, 2])
def test_scores_computed_during_training_match_tree_traversal(
    rows, decimals, monkeypatch
):
    rng = np.random.default_rng(rows)
    points = rng.standard_t(4, (rows, 3)).round(decimals)
    sample_indices = draw_sample_indices(rows, 20, 256, rng)
    split_randoms = draw_split_randoms(sample_indices, 3, rng)
    forest = Forest(build_trees(points, sample_indices, split_randoms))
    traversal_scores = forest.raw_scores(forest.path_lengths(points))
    if rows <= 1_024:
        monkeypatch.delattr(Forest, "path_lengths")
    assert np.array_equal(
        training_scores(points, sample_indices, split_randoms), traversal_scores
    )


def test_splits_are_uniform_over_non_constant_features_and_their_ranges():
    nodes = fit_test_forest(
        np.array([[0.0, 7.0, 0.0], [1.0, 7.0, 1.0]]), 0, trees=4_000
    )
    is_root = nodes["node"] == 1
    assert np.bincount(nodes["feature"][is_root]) == pytest.approx(
        [2_000, 0, 2_000], abs=120
    )
    assert np.histogram(nodes["threshold"][is_root], 4, (0, 1))[0] == pytest.approx(
        1_000, abs=110
    )


def test_independent_forests_agree_and_detect_injected_outliers_in_holdout_data():
    rng = np.random.default_rng(1)
    training_points, holdout_points = rng.standard_t(4, (2, 5_000, 3))
    holdout_points[:20] = rng.choice([-25, 25], (20, 3))
    path_lengths = [
        Forest(fit_test_forest(training_points, seed)).path_lengths(holdout_points)
        for seed in (1, 2)
    ]
    assert np.corrcoef(path_lengths)[0, 1] > 0.95
    assert set(np.argsort(path_lengths[0])[:20]) == set(range(20))

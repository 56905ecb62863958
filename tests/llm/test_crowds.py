"""Tests that near-duplicate clusters spanning many blocks give complete results with linear work."""

import math

import numpy as np
import pyarrow as pa
import pytest

from oddtape.execution.sizing import BROADCAST_ROWS_SETTING
from oddtape.llm import similarity
from oddtape.llm.embeddings import CosineSettings, near_duplicate_vectors
from oddtape.llm.jaccard import JaccardSettings, jaccard_join
from tests.llm.brute_force import cluster_by_similarity, build_shingles
from tests.llm.made_up import (
    make_documents_df,
    generate_text,
    make_df_with_conflicting_columns,
)
from tests.support import session_setting, collect_sorted_tuples


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the row count of each tiling pass: signatures first, then contents."""
    counts, original_by_tile = [], similarity._by_tile

    def spy_by_tile(df):
        counts.append(df.count())
        return original_by_tile(df)

    monkeypatch.setattr(similarity, "_by_tile", spy_by_tile)
    return counts


def _make_vectors_df(spark, vectors):
    columns = {"vec_id": pa.array(range(len(vectors))), "embedding": pa.array(vectors)}
    return make_df_with_conflicting_columns(spark, columns)


def test_links_dense_text_cluster_without_pairwise_comparison(spark, tile_rows):
    base_text = generate_text(1, 80)
    cluster_size = 5000
    rows = [
        (doc_id, f"{base_text} visitor {doc_id}") for doc_id in range(cluster_size - 1)
    ]
    rows += [(cluster_size - 1, rows[7][1]), rows[9]]

    actual = collect_sorted_tuples(
        jaccard_join(make_documents_df(spark, rows)), "doc_id", "class_id", "n_links"
    )

    assert actual == [(doc_id, 0, cluster_size - 1) for doc_id in range(cluster_size)]
    assert tile_rows == [0, 0]


def test_links_dense_vector_cluster_without_pairwise_comparison(spark, tile_rows):
    rng, cluster_size = np.random.default_rng(0), 5000
    vectors = rng.standard_normal(32) + 0.03 * rng.standard_normal((cluster_size, 32))

    actual = collect_sorted_tuples(
        near_duplicate_vectors(_make_vectors_df(spark, vectors.tolist()))
    )

    assert actual == [
        (vec_id, cluster_size - 1, 0, vec_id == 0) for vec_id in range(cluster_size)
    ]
    assert tile_rows == [0, 0]


def test_finds_all_links_for_adjacent_clusters_and_outliers_without_broadcasts(spark):
    words = [f"w{number}" for number in range(200)]
    texts = [
        " ".join(
            [
                *words[start : start + 100],
                *(f"{start}x{variant}y{n}" for n in range(variant % 30)),
            ]
        )
        for start in (0, 8, 30)
        for variant in range(70)
    ]
    rows = list(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))

    with session_setting(spark, BROADCAST_ROWS_SETTING, "0"):
        joined_df = jaccard_join(
            make_documents_df(spark, rows), JaccardSettings(block_rows=16)
        )
        actual = collect_sorted_tuples(
            joined_df, "doc_id", "n_links", "class_id", "kept"
        )

    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in rows}
    assert actual == cluster_by_similarity(
        shingle_sets, lambda a, b: 5 * len(a & b) >= 4 * len(a | b)
    )


def test_does_not_link_vectors_at_opposite_cluster_boundaries(spark):
    boundary_angle = math.acos(0.98) / 2 + 1e-7
    angles = [-boundary_angle, -0.02, -0.01, 0.01, 0.02, boundary_angle]
    vectors_df = _make_vectors_df(
        spark, [[math.cos(angle), math.sin(angle)] for angle in angles]
    )

    result_df = near_duplicate_vectors(
        vectors_df, settings=CosineSettings(block_rows=2)
    )

    assert collect_sorted_tuples(result_df, "vec_id", "n_links") == list(
        enumerate([4, 5, 5, 5, 5, 4])
    )

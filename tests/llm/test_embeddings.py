"""Tests for near-duplicate vector detection against a brute-force all-pairs reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from oddtape.llm.embeddings import CosineSettings, near_duplicate_vectors
from tests.llm.brute_force import cluster_by_similarity
from tests.llm.made_up import make_df_with_conflicting_columns
from tests.support import collect_sorted_tuples


def _make_vectors_df(spark, rows):
    ids, labels, vectors = list(zip(*rows)) or ((), (), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "label": pa.array(labels, pa.int32()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return make_df_with_conflicting_columns(spark, columns)


def _is_similar(item, other):
    (label, a), (other_label, b) = item, other
    if label is None or label != other_label or not a or not b or len(a) != len(b):
        return False
    if None in a + b or not all(map(math.isfinite, a + b)) or not (any(a) and any(b)):
        return False
    return np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)) >= 0.98


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centroid = rng.standard_normal(24)
    items = [
        (1, (centroid + 0.14 * rng.standard_normal(24)).tolist()) for _ in range(120)
    ]
    items += [(i % 3, rng.standard_normal(24).tolist()) for i in range(90)]
    items += [
        (label, (scale * centroid).tolist())
        for label in (1, 2, None)
        for scale in (1, 1, 3)
    ]
    items += [(0, [math.cos(step * 0.15), math.sin(step * 0.15)]) for step in range(12)]
    items += [(0, [1.0] * 3000), (0, [1.0] * 2999 + [2.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    items += [(0, vector) for vector in invalid_vectors * 2]
    rows = [
        (int(vec_id), *item) for vec_id, item in zip(rng.permutation(len(items)), items)
    ]

    vectors_df = _make_vectors_df(spark, [*rows, rows[0], (None, *items[0])])
    result_df = near_duplicate_vectors(
        vectors_df, "label", CosineSettings(block_rows=16)
    )

    expected = cluster_by_similarity(
        {vec_id: item for vec_id, *item in rows}, _is_similar
    )
    assert collect_sorted_tuples(result_df) == expected
    assert 1000 < sum(num_links for _, num_links, _, _ in expected) < 120 * 119


def test_empty_input_returns_no_components(spark):
    assert (
        collect_sorted_tuples(near_duplicate_vectors(_make_vectors_df(spark, []))) == []
    )


@pytest.mark.parametrize("vectors", [0, 10**4, 10**10])
def test_false_negative_rate_is_bounded_at_every_input_size(vectors):
    num_tables, num_bits = CosineSettings().tables_and_bits(vectors)
    assert 2**num_bits > vectors
    assert (1 - (1 - math.acos(0.98) / math.pi) ** num_bits) ** num_tables <= 1e-6


def test_links_pairs_just_above_threshold_but_not_just_below(spark):
    rng = np.random.default_rng(1)
    rows = []
    expected = []
    for vec_id in range(0, 4_000, 2):
        is_above = vec_id % 4 == 0
        cosine = 0.98 + (1e-9 if is_above else -1e-9)
        base, orthogonal = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        rotated = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (vec_id, vec_id % 3, base.tolist()),
            (vec_id + 1, vec_id % 3, rotated.tolist()),
        ]
        expected_rotated = (
            (vec_id + 1, 1, vec_id, False)
            if is_above
            else (vec_id + 1, 0, vec_id + 1, True)
        )
        expected += [(vec_id, int(is_above), vec_id, True), expected_rotated]

    assert (
        collect_sorted_tuples(
            near_duplicate_vectors(_make_vectors_df(spark, rows), "label")
        )
        == expected
    )


@pytest.mark.parametrize("planes", [8, 128, 800])
def test_hamming_distance_limit_is_tightest_within_tolerance(planes):
    rate = math.acos(0.98) / math.pi
    pmf = [
        math.comb(planes, k) * rate**k * (1 - rate) ** (planes - k)
        for k in range(planes + 1)
    ]
    limit = CosineSettings().most_differing_signs(planes)
    assert sum(pmf[limit + 1 :]) <= 1e-6 < sum(pmf[limit:])

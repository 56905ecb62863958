"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random

import numpy as np
import pytest

from oddtape.llm.jaccard import (
    JaccardSettings,
    drop_near_duplicates,
    jaccard_join,
    pruning_schedule,
    posterior_match_probabilities,
)
from tests.llm.brute_force import cluster_by_similarity, build_shingles
from tests.llm.made_up import make_documents_df, make_edge_case_rows, generate_text
from tests.support import collect_sorted_tuples


def _apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def _make_numbered_text(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def test_links_and_clusters_match_brute_force(spark):
    texts = [generate_text(seed, 60) for seed in range(100, 130)]
    texts += [
        _apply_random_edits(generate_text(7, 200), seed, seed % 6) for seed in range(90)
    ]
    texts += [
        generate_text(8, 60) + " " + generate_text(seed, 10 + seed % 30)
        for seed in range(200, 230)
    ]
    texts += [_make_numbered_text(start, start + 100) for start in range(1000, 1060, 8)]
    # The first pair shares 8 of 10 shingles (at the threshold), the second 7 of 9 (just below).
    texts += [
        _make_numbered_text(0, 14),
        _make_numbered_text(0, 12),
        _make_numbered_text(50, 63),
        _make_numbered_text(50, 61),
    ]
    texts += [
        "two words",
        "TWO\n words",
        "two more",
        _apply_random_edits(generate_text(1, 40_000), 1, 100),
    ]
    rows = [
        *enumerate(random.Random(0).sample(texts, len(texts))),
        *make_edge_case_rows(),
    ]

    joined_df = jaccard_join(
        make_documents_df(spark, rows), JaccardSettings(block_rows=8)
    )

    shingle_sets = {
        doc_id: build_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    expected = cluster_by_similarity(
        shingle_sets, lambda a, b: a and 5 * len(a & b) >= 4 * (len(a) + len(b - a))
    )
    assert (
        collect_sorted_tuples(joined_df, "doc_id", "n_links", "class_id", "kept")
        == expected
    )
    assert max(num_links for _, num_links, _, _ in expected) > 50


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    text = generate_text(1, 300)
    other_text = generate_text(2, 50)
    rows = [
        (5, text),
        (3, _apply_random_edits(text, 1, 1)),
        (9, text),
        (9, text),
        (4, other_text),
        (4, other_text),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (6, None), (7, ""), (8, ""), (None, text)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (None, 3, 4, 6, 7, 8)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert collect_sorted_tuples(jaccard_join(make_documents_df(spark, []))) == []


@pytest.mark.parametrize("agreeing", [0, 10, 20, 26, 32])
def test_posterior_matches_numerically_integrated_likelihood(agreeing):
    rates = np.linspace(0, 1, 1_000_001)
    likelihood = rates**agreeing * (1 - rates) ** (32 - agreeing)
    expected = likelihood[rates >= 0.8 + 0.2 / 256].sum() / likelihood.sum()
    assert posterior_match_probabilities(32, 0.8)[agreeing] == pytest.approx(
        expected, rel=1e-3
    )


@pytest.mark.parametrize(("similarity", "least", "most"), [(0.8, 1, 1), (0.5, 0, 0.01)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    similarity, least, most
):
    schedule = pruning_schedule(JaccardSettings())
    match_counts = (
        np.random.default_rng(0).random((20_000, schedule[-1][0])) < similarity
    ).cumsum(1)
    is_retained = np.all(
        [
            match_counts[:, num_hashes - 1] >= min_matches
            for num_hashes, min_matches in schedule
        ],
        0,
    )
    assert least <= is_retained.mean() <= most

"""Tests for Arrow batching, word hashing and connected components."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from oddtape.llm.batches import rebatch_by_size
from oddtape.llm.components import connected_components, union_sets
from oddtape.llm.corpus import ARROW_BYTES_SETTING, limit_arrow_batches
from oddtape.llm.words import split_on_spaces
from tests.llm.brute_force import find_connected_components
from tests.support import make_df, session_setting, collect_sorted_tuples

_TEXTS_STRATEGY = st.lists(st.text("ab é\n\x00中", max_size=30), min_size=1, max_size=8)


@settings(deadline=None)
@given(_TEXTS_STRATEGY)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_on_spaces(pa.array(["skipped", *texts])[1:])
    expected = [text.encode().split() for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


@settings(deadline=None)
@given(st.lists(_TEXTS_STRATEGY, max_size=4), st.integers(1, 200))
def test_rebatching_preserves_rows_and_bounds_batch_size_excluding_last_row(
    batches, limit
):
    rebatched = rebatch_by_size(
        (pa.record_batch({"text": texts}) for texts in batches), "text", limit
    )
    texts = [batch["text"].to_pylist() for batch in rebatched]
    assert sum(texts, []) == sum(batches, [])
    assert all(len("".join(batch[:-1]).encode()) < limit for batch in texts)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_local_union_find_matches_brute_force(edges):
    roots = np.arange(20)
    union_sets(roots, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == find_connected_components(range(20), edges)


def test_connected_components_handles_shuffled_chain_star_and_self_loops(spark):
    chain = random.Random(0).sample(range(-12, 12), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 160)),
        (900, 900),
    ]
    result_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges * 2 + [(None, 7)])
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_tuples(result_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_limits_arrow_batch_size_unless_already_configured(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    docs_df = spark.range(1000, numPartitions=1).selectExpr(
        "repeat('x', 10000) AS text"
    )
    with session_setting(spark, ARROW_BYTES_SETTING, "9m"):
        limit_arrow_batches(spark)
        assert spark.conf.get(ARROW_BYTES_SETTING) == "9m"
        spark.conf.unset(ARROW_BYTES_SETTING)
        limit_arrow_batches(spark)
        assert max(
            collect_sorted_tuples(docs_df.mapInArrow(get_batch_sizes, "size long"))
        ) < (3 << 20,)

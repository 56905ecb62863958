"""Tests for the interpolated n-gram language model against in-memory reference counts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from oddtape.llm.language_model import ModelSettings, mixture_weights, score_documents
from tests.llm.made_up import make_documents_df, make_edge_case_rows, generate_text
from tests.support import collect_records, collect_sorted_tuples

_SMALL_CHUNK_SETTINGS = ModelSettings(chunk_bytes=20_000)
_TRAINING_FILTER = "doc_id % 7 != 2"


def _is_training(doc_id: int | None) -> bool:
    return doc_id is not None and doc_id % 7 != 2


def _extract_token_ngrams(text: str | None) -> list[list[tuple]]:
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = ["start", "start", *(text or "").encode().lower().split(), "end"]
    return [
        [tuple(tokens[end - n : end]) for n in (1, 2, 3)]
        for end in range(3, len(tokens) + 1)
    ]


def _count_ngrams(texts) -> tuple[Counter, Counter]:
    ngrams = [
        ngram
        for text in texts
        for event in _extract_token_ngrams(text)
        for ngram in event
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    phrases = [generate_text(seed, 4).title() for seed in range(150)]
    return [
        (doc_id, " ".join(rng.choices(phrases, k=12))) for doc_id in range(200)
    ] + make_edge_case_rows()


@pytest.fixture(scope="module")
def weights(spark, rows):
    weights_df = mixture_weights(
        make_documents_df(spark, rows), F.expr(_TRAINING_FILTER), _SMALL_CHUNK_SETTINGS
    )
    return {
        tuple(bucket): np.array(values)
        for bucket, values in collect_sorted_tuples(weights_df)
    }


def test_scores_match_exact_counts_and_mixture_weights(spark, rows, weights):
    counts, context_counts = _count_ngrams(
        text for doc_id, text in rows if _is_training(doc_id)
    )
    total_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in counts) + 1

    def compute_probability(event):
        totals = np.array(
            [vocab_size, *(context_counts[ngram[:-1]] for ngram in event)]
        )
        mixture = weights.get(tuple(int(c).bit_length() for c in totals[2:]), 1) * (
            totals > 0
        )
        return (
            mixture
            @ ([1, *map(counts.__getitem__, event)] / totals.clip(1))
            / mixture.sum()
        )

    scored = collect_records(
        score_documents(
            make_documents_df(spark, rows),
            F.expr(_TRAINING_FILTER),
            _SMALL_CHUNK_SETTINGS,
        )
    )
    assert Counter(row["doc_id"] for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        events = _extract_token_ngrams(dict(rows)[row["doc_id"]])
        unigram_counts = [counts[event[0]] for event in events]
        assert row["training"] == _is_training(row["doc_id"])
        assert (row["n_tokens"], row["train_tokens"]) == (len(events), total_tokens)
        assert row["n_known"] == sum(map(bool, unigram_counts))
        base_score = sum(
            math.log10((count + 1) / (total_tokens + vocab_size))
            for count in unigram_counts
        )
        assert row["base_score"] == pytest.approx(base_score, rel=1e-9)
        assert row["score"] == pytest.approx(
            sum(math.log10(compute_probability(e)) for e in events)
        )
    held_out = [row for row in scored if row["doc_id"] in range(2, 200, 7)]
    assert all(row["score"] > 0.6 * row["base_score"] for row in held_out)


def test_weights_maximise_leave_one_document_out_likelihood(rows, weights):
    texts = [text for doc_id, text in rows if _is_training(doc_id)]
    counts, context_counts = _count_ngrams(texts)
    uniform_prob = 1 / (sum(len(ngram) == 1 for ngram in counts) + 1)
    buckets = defaultdict(list)
    for text in texts:
        doc_counts, doc_context_counts = _count_ngrams([text])
        for event in _extract_token_ngrams(text):
            totals = [
                context_counts[ngram[:-1]] - doc_context_counts[ngram[:-1]]
                for ngram in event
            ]
            probs = [
                (counts[ngram] - doc_counts[ngram]) / max(total, 1)
                for ngram, total in zip(event, totals)
            ]
            buckets[tuple(total.bit_length() for total in totals[1:])].append(
                [uniform_prob, *probs]
            )
    assert buckets.keys() == weights.keys()
    for bucket, events in buckets.items():
        estimates = np.array(events)
        em_weights = np.full(4, 0.25)
        for _ in range(300):
            soft_counts = (
                estimates * em_weights / (estimates @ em_weights)[:, None]
            ).sum(axis=0) + 1
            em_weights = soft_counts / soft_counts.sum()
        assert weights[bucket].sum() == pytest.approx(1)
        assert (
            np.log(estimates @ weights[bucket] / (estimates @ em_weights)).mean()
            > -0.02
        )


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_df = score_documents(
        make_documents_df(spark, [(1, "a b"), (2, None)]), F.lit(False)
    )
    assert collect_sorted_tuples(untrained_df) == [
        (1, False, 3, 0, 0, 0, 0, 1),
        (2, False, 1, 0, 0, 0, 0, 1),
    ]
    assert (
        collect_sorted_tuples(
            score_documents(make_documents_df(spark, []), F.lit(True))
        )
        == []
    )

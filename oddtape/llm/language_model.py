"""An n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates
of orders 1 to n. The weights depend on the token's bucket: the training count of each of its
contexts, binned by powers of two.

The weights are learned on leave-one-out counts. Each training document in turn is subtracted from
the counts, and its tokens are estimated from the remainder. These events form a histogram by bucket
and by estimates, quantized to half powers of two, which bounds its size for any corpus.
Expectation-maximisation (EM) then fits each bucket's weights to its histogram.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddtape.llm.batches import (
    lengths_to_offsets,
    lengths_to_row_indices,
    row_sums,
    to_numpy,
)
from oddtape.llm.corpus import select_texts
from oddtape.llm.ngram_counts import CountedChunk, CountedCorpus

_LEVEL_BITS = 7
_ZERO_LEVEL = (1 << _LEVEL_BITS) - 1
_LEVELS_PER_HALVING = 2
_MAX_STEPS = 500
_CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class ModelSettings:
    """A task holds `chunk_bytes` of text at a time and needs about 25 times that much memory."""

    order: int = 3
    chunk_bytes: int = 6 << 20

    def __post_init__(self) -> None:
        if not 1 <= self.order <= 4:
            raise ValueError("the order must be between 1 and 4")


def score_documents(
    docs: DataFrame, training: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the rows where `training` is true, then score all rows.

    Text is split on ASCII whitespace, with A-Z lower-cased and an end-of-text token appended.
    Returns `doc_id`, `training`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (log10 probability under an add-one unigram model), `score` (the same under the
    interpolated model) and `perplexity`. All out-of-vocabulary words share one extra token type.

    A null or blank text has only the end-of-text token, and long texts are not truncated. A null
    `training` counts as false, and without training rows both scores are 0. Every row is counted
    and produces one output row, including duplicates and null ids; other columns are ignored.
    """
    corpus = _build_counted_corpus(docs, training, settings)
    mixtures = _fit_mixture_weights(corpus, settings.order).agg(
        F.collect_list(F.struct("bucket", "weights"))
    )
    schema = (
        "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double"
    )
    scores = corpus.map(_score_chunk, schema, mixtures=mixtures)
    return scores.withColumn("perplexity", F.expr("power(10, -score / n_tokens)"))


def mixture_weights(
    docs: DataFrame, training: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return the interpolation weights that `score_documents` uses, for inspection.

    `context_bits` holds the bit lengths of the counts of the preceding 1, 2, ... tokens. `weights`
    holds the weight of the uniform distribution, followed by those of orders 1, 2, ...
    """
    context_bits = [
        F.shiftright("bucket", _LEVEL_BITS * i).bitwiseAND(_ZERO_LEVEL)
        for i in range(settings.order - 1)
    ]
    fitted_weights = _fit_mixture_weights(
        _build_counted_corpus(docs, training, settings), settings.order
    )
    return fitted_weights.select(
        F.array(*context_bits).cast("array<int>").alias("context_bits"), "weights"
    )


def _build_counted_corpus(
    docs: DataFrame, training: Column, settings: ModelSettings
) -> CountedCorpus:
    texts = select_texts(docs, F.coalesce(training, F.lit(False)).alias("training"))
    return CountedCorpus(texts, settings.order, settings.chunk_bytes)


def _fit_mixture_weights(corpus: CountedCorpus, order: int) -> DataFrame:
    def fit_bucket(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("levels")
        levels = to_numpy(histogram["levels"])[:, None] >> _LEVEL_BITS * np.arange(
            order + 1
        )
        levels &= _ZERO_LEVEL
        estimates = np.exp2(-levels / _LEVELS_PER_HALVING) * (levels != _ZERO_LEVEL)
        weights = maximise_likelihood(estimates, to_numpy(histogram["events"]))
        return pa.table({"bucket": histogram["bucket"][:1], "weights": [weights]})

    return (
        corpus.map(_count_deleted_estimates, "bucket long, levels long, events long")
        .groupBy("bucket", "levels")
        .agg(F.sum("events").alias("events"))
        .groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket long, weights array<double>")
    )


def maximise_likelihood(estimates: np.ndarray, event_counts: np.ndarray) -> np.ndarray:
    """Fit a mixture weight per column of `estimates` by EM, weighting rows by `event_counts`.

    Each column gets a pseudocount of one, so no weight falls to zero in a sparse bucket.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(_MAX_STEPS):
        expected_counts = (
            weights * ((event_counts / (estimates @ weights)) @ estimates) + 1
        )
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < _CONVERGENCE_TOLERANCE:
            break
    return weights


def _context_counts(counts: list[np.ndarray], lengths: np.ndarray) -> list[np.ndarray]:
    """Return the counts of each token's contexts of length 1, 2, ...

    A context count is the count of the n-gram that ends one token earlier. The start-of-text
    context has the same count as the end-of-text token.
    """
    offsets = lengths_to_offsets(lengths)
    contexts = [np.roll(count, 1) for count in counts[:-1]]
    for context in contexts:
        context[offsets[:-1]] = counts[0][offsets[1:] - 1]
    return contexts


def _assign_context_buckets(contexts: list[np.ndarray], n_tokens: int) -> np.ndarray:
    buckets = np.zeros(n_tokens, np.int64)
    for i, context in enumerate(contexts):
        buckets |= np.frexp(context)[1] << _LEVEL_BITS * i
    return buckets


def _quantize_estimate(estimate: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        neg_log_prob = -np.log2(estimate)
    return np.minimum(np.rint(neg_log_prob * _LEVELS_PER_HALVING), _ZERO_LEVEL).astype(
        np.int64
    )


def _count_within_document(documents: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """Count the occurrences of each token's n-gram within its own document."""
    _, inverse, counts = np.unique(
        documents << 32 | ngrams, return_inverse=True, return_counts=True
    )
    return counts[inverse]


def _count_deleted_estimates(counted: CountedChunk) -> pa.Table:
    chunk, stats = counted.chunk, counted.facts
    count_in_doc = partial(
        _count_within_document, lengths_to_row_indices(chunk.lengths)
    )
    counts = [
        count - count_in_doc(ngrams)
        for count, ngrams in zip(counted.counts, counted.grams)
    ]
    contexts = _context_counts(counts, chunk.lengths)
    remaining_tokens = np.repeat(stats["train_tokens"] - chunk.lengths, chunk.lengths)
    training = np.repeat(chunk.training, chunk.lengths)

    level_bits = _LEVEL_BITS * (len(counts) + 1)
    bin_keys = _assign_context_buckets(contexts, len(training))[training] << level_bits
    bin_keys |= _quantize_estimate(1 / (stats["train_types"] + 1))
    for n, (count, context) in enumerate(zip(counts, [remaining_tokens, *contexts]), 1):
        bin_keys |= (
            _quantize_estimate(count[training] / np.maximum(context[training], 1))
            << _LEVEL_BITS * n
        )
    bin_keys, event_counts = np.unique(bin_keys, return_counts=True)
    buckets, levels = np.divmod(bin_keys, 1 << level_bits)
    return pa.table({"bucket": buckets, "levels": levels, "events": event_counts})


def _score_chunk(counted: CountedChunk) -> pa.Table:
    chunk = counted.chunk
    counts = counted.counts
    stats = counted.facts
    train_tokens = stats["train_tokens"]
    vocab_size = stats["train_types"] + 1
    contexts = _context_counts(counts, chunk.lengths)
    buckets = pa.array(
        _assign_context_buckets(contexts, len(chunk.tokens))
    ).dictionary_encode()
    fitted_weights = {
        mixture["bucket"]: mixture["weights"] for mixture in stats["mixtures"]
    }
    uniform_weights = [1.0] * (len(counts) + 1)
    weights = np.array(
        [
            fitted_weights.get(bucket, uniform_weights)
            for bucket in buckets.dictionary.to_pylist()
        ]
    ).T
    bucket_indices = to_numpy(buckets.indices)

    # An order with an unseen context has no estimate, so renormalize over the remaining weights.
    total_weight = weights[0][bucket_indices]
    weighted_sum = total_weight / vocab_size
    for order_weights, count, context in zip(
        weights[1:], counts, [train_tokens, *contexts]
    ):
        weight = order_weights[bucket_indices] * (context > 0)
        weighted_sum += weight * count / np.maximum(context, 1)
        total_weight += weight
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "training": chunk.training,
            "n_tokens": chunk.lengths,
            "n_known": row_sums(counts[0] > 0, chunk.lengths),
            "train_tokens": np.full(len(chunk.lengths), train_tokens),
            "base_score": row_sums(
                np.log10((counts[0] + 1) / (train_tokens + vocab_size)), chunk.lengths
            ),
            "score": row_sums(np.log10(weighted_sum / total_weight), chunk.lengths),
        }
    )

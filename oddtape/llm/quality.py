"""Document quality classifier using a naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Each text is represented by binary n-gram features over tokens and token shapes; shapes generalise
to unseen words. Each feature is scaled by its log-count ratio between good and poor documents, and
a linear hinge-loss model is fitted by dual coordinate descent (Hsieh et al., 2008). Platt scaling
converts the margin to a probability.

Spark counts the n-grams over the labelled documents, while the solver trains on a bounded sample.
Scoring requires no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddtape.llm.batches import (
    Batches,
    get_value_bytes,
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    row_sums,
    run_starts,
    rebatch_by_size,
    to_numpy,
)
from oddtape.llm.corpus import select_labelled_texts, select_texts
from oddtape.llm.logistic import fit_logistic, sigmoid
from oddtape.llm.words import (
    is_digit,
    is_letter,
    is_space,
    mix64,
    ngram_hashes,
    split_runs,
    string_hashes,
)

# Shapes use separate hash buckets so that rare words in long texts cannot collide with them.
_TOKEN_SLOTS, _SHAPE_SLOTS = 1 << 20, 1 << 17
_SLOTS = _TOKEN_SLOTS + _SHAPE_SLOTS
_TOKEN_ORDER, _SHAPE_ORDER = 2, 4
_BATCH_BYTES = 1 << 19
# Prior slope and intercept for Platt scaling, updated using the holdout set.
_PLATT_PRIOR = np.array([4.0, 0.0])


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality classifier.

    The solver's sample is capped at `sample_rows` documents and `sample_bytes` of text. `cost`
    weights the hinge loss relative to the L2 penalty. Training stops when no projected gradient
    exceeds `tolerance`, or after `max_epochs`.
    """

    cost: float = 0.1
    smoothing: float = 1.0
    sample_rows: int = 20_000
    sample_bytes: int = 32 << 20
    tolerance: float = 0.05
    max_epochs: int = 50


@dataclass(frozen=True)
class QualityModel:
    """Linear model whose logit is `bias` plus the `weights` of a text's hashed n-gram features."""

    weights: np.ndarray
    bias: float


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train on the documents that `labels` (`doc_id`, `label`) marks as good (1) or poor (0).

    One in eight documents is held out for calibration. Null labels are ignored, and rows are not
    deduplicated. With no labels, every text scores 0.5.
    """
    labelled_docs = select_labelled_texts(docs, labels).withColumns(
        {
            "draw": F.xxhash64("doc_id"),
            "held_aside": F.expr("pmod(hash(doc_id), 8) = 0"),
        }
    )
    ratios = log_count_ratios(
        labelled_docs.filter("NOT held_aside"), settings.smoothing
    )
    sample_df = _sample_training_rows(labelled_docs, settings).mapInArrow(
        _with_features, "draw long, label boolean, held_aside boolean, slots array<int>"
    )
    sample = sample_df.toArrow().sort_by("draw")
    train, holdout = (
        sample.filter(pc.equal(sample["held_aside"], is_holdout))
        for is_holdout in (False, True)
    )

    weights, bias = fit_dual_coordinate_descent(
        _extract_examples(train), to_numpy(train["label"]), ratios, settings
    )
    margins = np.array(
        [
            weights[feature_ids].sum() + bias
            for feature_ids in _extract_examples(holdout)
        ]
    )
    slope, intercept = _fit_platt_scaling(margins, to_numpy(holdout["label"]))
    return QualityModel(
        (slope * weights).astype(np.float32), float(slope * bias + intercept)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability that the full text is of good quality.

    Null or blank texts are scored using only the bias. Returns one row per input row, including
    duplicates and rows with a null ID; other columns are ignored.
    """
    return select_texts(docs).mapInArrow(
        partial(_score_batches, model), "doc_id long, score double"
    )


def log_count_ratios(labelled_docs: DataFrame, smoothing: float) -> np.ndarray:
    """Compute each feature's log ratio of normalised counts in good versus poor documents.

    Features absent from all labelled documents carry no signal, so their ratio is 0.
    """
    feature_counts = (
        labelled_docs.select("text", "label")
        .mapInArrow(_count_features, "slot int, good long, poor long")
        .groupBy("slot")
        .agg(F.sum("good").alias("good"), F.sum("poor").alias("poor"))
        .toArrow()
    )
    pos_counts, neg_counts = (
        to_numpy(feature_counts[name]) + smoothing for name in ("good", "poor")
    )
    ratios = np.zeros(_SLOTS)
    ratios[to_numpy(feature_counts["slot"])] = np.log(
        pos_counts / pos_counts.sum()
    ) - np.log(neg_counts / neg_counts.sum())
    return ratios


def fit_dual_coordinate_descent(
    examples: list[np.ndarray],
    labels: np.ndarray,
    ratios: np.ndarray,
    settings: QualitySettings,
) -> tuple[np.ndarray, float]:
    """Minimise |w|^2 / 2 + cost * hinge loss, updating one dual variable at a time.

    Each example is an array of feature IDs whose values are given by `ratios`; the bias is treated
    as an extra feature. Returns w * ratios, which applies to unscaled binary features, and the bias.
    """
    squared_ratios = ratios**2
    signs = np.where(labels, 1.0, -1.0).tolist()
    hessian_diag = [squared_ratios[feature_ids].sum() + 1 for feature_ids in examples]
    alphas = [0.0] * len(examples)
    weights = np.zeros(len(ratios))
    bias = 0.0
    rng = np.random.default_rng(0)
    for _ in range(settings.max_epochs):
        max_violation = 0.0
        for i in rng.permutation(len(examples)).tolist():
            feature_ids, old_alpha = examples[i], alphas[i]
            gradient = signs[i] * (weights.take(feature_ids).sum() + bias) - 1
            alphas[i] = min(
                max(old_alpha - gradient / hessian_diag[i], 0.0), settings.cost
            )
            if step := (alphas[i] - old_alpha) * signs[i]:
                max_violation = max(max_violation, abs(gradient))
                weights[feature_ids] += step * squared_ratios[feature_ids]
                bias += step
        if max_violation <= settings.tolerance:
            break
    return weights, bias


def _sample_training_rows(
    labelled_docs: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Sample the rows with the lowest `draw` hashes, up to the row and byte limits.

    Each text's size is capped at `_SLOTS`, the maximum number of features it can have.
    """
    sizes = labelled_docs.select(
        "draw", F.least(F.octet_length("text"), F.lit(_SLOTS)).alias("size")
    )
    candidates = sizes.orderBy("draw").limit(settings.sample_rows + 1).toArrow()
    num_within_budget = np.searchsorted(
        np.cumsum(to_numpy(candidates["size"])), settings.sample_bytes, "right"
    )
    excluded_hashes = candidates["draw"][
        min(int(num_within_budget), settings.sample_rows) :
    ]
    return (
        labelled_docs.filter(F.col("draw") < excluded_hashes[0].as_py())
        if len(excluded_hashes)
        else labelled_docs
    )


def _extract_examples(table: pa.Table) -> list[np.ndarray]:
    return [feature_ids.values.to_numpy() for feature_ids in table["slots"]]


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    num_positive = labels.sum()
    targets = np.where(
        labels,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )
    ones = np.ones(len(margins))
    return fit_logistic(np.column_stack([margins, ones]), targets, ones, _PLATT_PRIOR)


def _hash_ngram_features(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram feature IDs, flattened, and the number per text.

    Tokens are runs of letters and digits, or runs of other non-whitespace characters.
    """
    data = get_value_bytes(strings)
    char_classes = (~is_space(data)).view(np.uint8) + (is_letter(data) | is_digit(data))
    tokens = split_runs(strings, char_classes)
    vocabulary, token_ids = tokens.dictionary()
    doc_indices = lengths_to_row_indices(tokens.counts)

    predicates = (
        pc.utf8_is_lower,
        pc.utf8_is_title,
        pc.utf8_is_upper,
        pc.utf8_is_alpha,
    )
    shape_flags = [
        *(predicate(vocabulary) for predicate in predicates),
        pc.equal(pc.utf8_length(vocabulary), 1),
    ]
    shapes = np.packbits([to_numpy(flag) for flag in shape_flags], axis=0)[0][token_ids]
    for lag in (1, 2):
        is_repeat = (token_ids[lag:] == token_ids[:-lag]) & (
            doc_indices[lag:] == doc_indices[:-lag]
        )
        shapes[lag:] |= is_repeat

    hashes = string_hashes(pc.utf8_lower(vocabulary))[token_ids]
    feature_ids = [
        ngrams % _TOKEN_SLOTS
        for ngrams in ngram_hashes(hashes, tokens.counts, _TOKEN_ORDER)
    ]
    for ngrams in ngram_hashes(
        mix64(shapes.astype(np.uint64)), tokens.counts, _SHAPE_ORDER
    ):
        feature_ids.append(ngrams % _SHAPE_SLOTS + _TOKEN_SLOTS)
    keys = np.sort(np.array(feature_ids, np.int64) + (doc_indices << 32), axis=None)
    keys = keys[run_starts(keys)]
    counts = np.diff(
        np.searchsorted(keys, lengths_to_offsets(np.full(len(strings), 1 << 32)))
    )
    return keys.astype(np.int32), counts


def _count_features(batches: Batches) -> Batches:
    feature_counts = np.zeros(2 * _SLOTS, np.int64)
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        feature_ids, row_lengths = _hash_ngram_features(batch["text"])
        np.add.at(
            feature_counts,
            2 * feature_ids + np.repeat(to_numpy(batch["label"]), row_lengths),
            1,
        )
    neg_counts, pos_counts = feature_counts.reshape(-1, 2).T
    seen_ids = np.flatnonzero(neg_counts + pos_counts).astype(np.int32)
    yield pa.record_batch(
        {"slot": seen_ids, "good": pos_counts[seen_ids], "poor": neg_counts[seen_ids]}
    )


def _with_features(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        feature_ids = to_list_array(*_hash_ngram_features(batch["text"]))
        yield batch.select(["draw", "label", "held_aside"]).append_column(
            "slots", feature_ids
        )


def _score_batches(model: QualityModel, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        feature_ids, row_lengths = _hash_ngram_features(batch["text"])
        logits = (
            row_sums(model.weights[feature_ids].astype(float), row_lengths) + model.bias
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": sigmoid(logits)})

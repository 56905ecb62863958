"""Jaccard self-join on word shingles, with Bayesian pruning of MinHash candidates.

MinHash bands generate candidate pairs. Each pair's MinHash values are compared in rounds, and it is
pruned as soon as the posterior probability that its similarity reaches the threshold falls below
a tolerance (BayesLSH-Lite; Satuluri and Parthasarathy, 2012). The remaining pairs are verified on
their full shingle sets, so no pair below the threshold is linked.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddtape.execution.sizing import checkpoint_with_metrics
from oddtape.llm.batches import (
    Batches,
    to_binary_array,
    get_value_bytes,
    get_lengths,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    run_starts,
    rebatch_by_size,
    to_numpy,
)
from oddtape.llm.cliques import ROUNDING_MARGIN, Ball
from oddtape.llm.corpus import select_texts, exclude_doc_ids
from oddtape.llm.similarity import (
    SearchStrategy,
    binomial_pmf,
    find_similarity_components,
)
from oddtape.llm.words import mix64, ngram_hashes, split_on_spaces

_BAND_VALUES = 5
_VALUES_PER_ROUND = 32
# A signature keeps one byte of each MinHash value, so unequal values collide at this rate.
_CHANCE_AGREEMENT = 1 / 256
_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class JaccardSettings:
    """`tolerance` bounds the probability that a pair exactly at the threshold collides in no band,
    and is also the posterior cutoff for pruning. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6
    block_rows: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.tolerance < 1
            and self.shingle_words > 0
        ):
            raise ValueError(f"settings out of range: {self}")

    @property
    def bands(self) -> int:
        miss_prob = max(1 - self.threshold**_BAND_VALUES, self.tolerance)
        return math.ceil(math.log(self.tolerance, miss_prob))


def jaccard_join(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Link documents with similar shingle sets and group them into connected components.

    Returns `doc_id`, `class_id` (the smallest id in the component), `n_links` (the number of
    directly linked documents) and `kept` (`doc_id` = `class_id`). Text is lower-cased and split on
    ASCII whitespace; shingles are compared by 64-bit hashes.

    A text shorter than a shingle counts as one shingle, and long texts are not truncated. Null or
    blank texts are never linked. The threshold is inclusive. Rows that share an id are
    deduplicated to the text with the smallest hash. Rows with a null id are dropped, other
    columns are ignored, and empty input gives an empty result.
    """
    contents = (
        select_texts(docs)
        .filter("doc_id IS NOT NULL")
        .selectExpr("doc_id AS id", "xxhash64(text) AS version", "text")
    )
    sketches = contents.mapInArrow(
        partial(_compute_sketches, settings),
        "id long, version long, n_bytes long, size long, fingerprint binary, signature binary",
    )
    strategy = SearchStrategy(
        tables=settings.bands,
        code_bytes=_BAND_VALUES,
        block_rows=settings.block_rows,
        prune=partial(
            _may_reach_threshold, settings.threshold, pruning_schedule(settings)
        ),
        verify=partial(_reaches_threshold, settings),
        ball=Ball(
            partial(_common_shingles, settings), partial(_is_near_centre, settings)
        ),
    )
    return find_similarity_components(sketches, contents, strategy).selectExpr(
        "id AS doc_id",
        "component_id AS class_id",
        "n_links",
        "id = component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all its columns.

    Rows that share that id are deduplicated to one. Rows with a null id or without words are never
    treated as near-duplicates.
    """
    duplicate_ids = select_texts(docs).groupBy("doc_id").count().filter("count > 1")
    affected = checkpoint_with_metrics(
        jaccard_join(docs, settings)
        .join(duplicate_ids, "doc_id", "left")
        .filter("NOT kept OR count IS NOT NULL")
        .select("doc_id", "kept"),
        "count_if(kept) AS repeated",
    )
    unique_docs = exclude_doc_ids(docs, affected.as_join_side())
    if not affected.metrics["repeated"]:
        return unique_docs
    ids_to_dedupe = affected.as_join_side(
        affected.rows.filter("kept").selectExpr("doc_id AS repeated")
    )
    duplicate_rows = docs.join(
        ids_to_dedupe, docs["doc_id"] == ids_to_dedupe["repeated"], "left_semi"
    )
    min_hash_row = F.min_by(F.struct("*"), F.xxhash64(F.to_json(F.struct("*"))))
    return unique_docs.union(
        duplicate_rows.groupBy("doc_id").agg(min_hash_row.alias("row")).select("row.*")
    )


def posterior_match_probabilities(n_compared: int, threshold: float) -> np.ndarray:
    """Return the posterior P(similarity >= threshold) for each number of matching MinHash values.

    Under a uniform prior the match rate follows a Beta distribution, whose tail is a binomial sum.
    """
    match_rate = threshold + (1 - threshold) * _CHANCE_AGREEMENT
    return np.cumsum(binomial_pmf(n_compared + 1, match_rate))[:-1]


def pruning_schedule(settings: JaccardSettings) -> list[tuple[int, int]]:
    """Return (values compared so far, minimum matches required) for each pruning round."""
    n_hashes = settings.bands * _BAND_VALUES
    schedule = []
    for n_compared in [
        *range(_VALUES_PER_ROUND, n_hashes, _VALUES_PER_ROUND),
        n_hashes,
    ]:
        prunable = (
            posterior_match_probabilities(n_compared, settings.threshold)
            < settings.tolerance
        )
        schedule.append((n_compared, min(int(prunable.sum()), n_compared)))
    return schedule


def _shingle_sets(
    strings: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, concatenated, and the count per text."""
    words = split_on_spaces(pc.utf8_lower(strings))
    *_, ngrams = ngram_hashes(words.hashes(), words.counts, shingle_words)
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingles = ngrams[concat_ranges(np.cumsum(words.counts) - counts, counts)]
    for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:stop].sort()
    distinct = run_starts(shingles, lengths_to_row_indices(counts))
    return shingles[distinct], row_sums(distinct, counts)


def _compute_sketches(settings: JaccardSettings, batches: Batches) -> Batches:
    n_hashes = settings.bands * _BAND_VALUES
    multipliers = (
        np.random.default_rng(settings.seed).integers(0, 1 << 32, n_hashes, np.uint32)
        | 1
    )
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        shingles, sizes = _shingle_sets(batch["text"], settings.shingle_words)
        non_empty = sizes > 0
        hashes32, starts = (
            shingles.astype(np.uint32),
            lengths_to_offsets(sizes)[:-1][non_empty],
        )
        minhashes = np.array(
            [np.minimum.reduceat(hashes32 * factor, starts) for factor in multipliers]
        )
        signatures = np.zeros((len(batch), n_hashes), np.uint8)
        signatures[non_empty] = minhashes.T.astype(np.uint8)
        checksums = np.column_stack(
            [row_sums(shingles, sizes), row_sums(mix64(shingles), sizes)]
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "version": batch["version"],
                "n_bytes": get_lengths(batch["text"]),
                "size": sizes,
                "fingerprint": pc.if_else(
                    non_empty, to_binary_array(checksums, np.full(len(batch), 2)), None
                ),
                "signature": to_binary_array(signatures, np.full(len(batch), n_hashes)),
            }
        )


def _may_reach_threshold(
    threshold: float,
    schedule: list[tuple[int, int]],
    batch: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    signatures = get_value_bytes(batch["signature"]).reshape(len(batch), -1)
    sizes = to_numpy(batch["size"])[np.stack([left, right])]
    is_candidate = sizes.min(axis=0) / sizes.max(axis=0) >= threshold
    match_counts = np.zeros(len(left), np.int64)
    offset = 0
    for n_compared, min_matches in schedule:
        pairs = np.flatnonzero(is_candidate)
        values = signatures[:, offset:n_compared]
        match_counts[pairs] += (values[left[pairs]] == values[right[pairs]]).sum(axis=1)
        is_candidate &= match_counts >= min_matches
        offset = n_compared
    return is_candidate


def _reaches_threshold(
    settings: JaccardSettings,
    batch: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    shingles, sizes = _shingle_sets(batch["text"], settings.shingle_words)
    encoded = pa.array(shingles).dictionary_encode()
    sets = np.split(to_numpy(encoded.indices).astype(np.intp), np.cumsum(sizes)[:-1])
    in_left_set = np.zeros(len(encoded.dictionary), bool)
    intersection = np.zeros(len(left), np.int64)
    for start, stop in pairwise([*np.flatnonzero(run_starts(left)), len(left)]):
        left_shingles, right_rows = sets[left[start]], right[start:stop]
        in_left_set[left_shingles] = True
        right_shingles = np.concatenate([sets[row] for row in right_rows.tolist()])
        intersection[start:stop] = row_sums(
            in_left_set[right_shingles], sizes[right_rows]
        )
        in_left_set[left_shingles] = False
    return (
        intersection / (sizes[left] + sizes[right] - intersection) >= settings.threshold
    )


def _common_shingles(settings: JaccardSettings, batch: pa.RecordBatch) -> bytes:
    """Return the shingles found in a majority of the texts, which filters out per-copy edits."""
    shingles, _ = _shingle_sets(batch["text"], settings.shingle_words)
    distinct, doc_frequencies = np.unique(shingles, return_counts=True)
    return distinct[2 * doc_frequencies > len(batch)].tobytes()


def _is_near_centre(
    settings: JaccardSettings, centre: bytes, batch: pa.RecordBatch
) -> np.ndarray:
    centre_shingles = np.frombuffer(centre, np.uint64)
    shingles, sizes = _shingle_sets(batch["text"], settings.shingle_words)
    intersection = row_sums(
        to_numpy(pc.is_in(pa.array(shingles), pa.array(centre_shingles))), sizes
    )
    return (
        intersection / (sizes + len(centre_shingles) - intersection)
        >= (1 + settings.threshold) / 2 + ROUNDING_MARGIN
    )
